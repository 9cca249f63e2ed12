"""Corpus operators on small made-up documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from wardgrid.llm import decontaminate, exact_dedup, license_scan, mixing, quality, simhash, toxicity
from wardgrid.llm.labelled import encoded_examples, training_rows
from wardgrid.llm.storage import shared_path

WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
# Made up for the test: ids repeat, every column has nulls, texts are blank, very long or equal but for case.
ROWS = [
    (1, "The MIT License, and the mit  license again", "b"), (2, "the mit license, and the mit  license again", "a"),
    (3, None, None), (4, "", "a"), (5, "  \n", "b"), (6, "Über GNU General\nPublic License", "a"), (7, "über gnu general\npublic license", None),
    (8, LONG + " apache license", "a"), (9, LONG + " APACHE license", "a"), (9, "one two", "b"), (9, "one two", "b"), (None, "one two", "c"),
    (10, f"x {PASSAGE} y", "c"), (11, PASSAGE.upper(), "c"), (12, "alpha beta gamma", "c"), (13, "tiny item here", "c"),
]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def clashing(docs):
    """Columns that stages add themselves, and a name with a dot."""
    for name in ("row_number", "toxicity", "overlap", "print", "taken", "Positions", "digest", "a.b", "_metadata"):
        docs = docs.withColumn(name, docs["source"])
    return docs


def test_exact_dedup_keeps_the_largest_id(docs, none):
    rows = exact_dedup.dedup_report(docs).collect()
    assert len(rows) == len(ROWS)
    groups: dict[str, list] = {}
    for i, text, _ in ROWS:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(i)
    for r in rows:
        ids = groups[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max(i for i in ids if i is not None))
    assert sum(r.kept for r in rows) == len(groups)
    assert exact_dedup.dedup_report(none).count() == 0


def test_exact_dedup_compares_whole_texts_when_digests_meet(spark, docs):
    store = exact_dedup.DedupStore(spark, shared_path(spark, "weak"), digest=lambda t: t.substr(1, 1))
    store.add(docs)
    kept = store.decisions().where("place = keep.place").count()
    assert kept == len({lower(t) for _, t, _ in ROWS})


def test_exact_dedup_compares_common_digests_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COMMON", 5)
    texts = ["same"] * 40 + ["sand"] + ["tie"] * 30 + ["one", "one", "off"]
    store = exact_dedup.DedupStore(spark, shared_path(spark, "common"), digest=lambda t: t.substr(1, 1))
    store.add(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    kept = {r.key: r["size"] for r in store.decisions().where("place = keep.place").collect()}
    assert kept == {39: 40, 40: 1, 70: 30, 72: 2, 73: 1}


def test_exact_dedup_state_outlives_a_batch(spark, docs):
    folder = shared_path(spark, "batches")
    for part in (docs.where("doc_id < 6"), docs.where("doc_id >= 6 or doc_id is null")):
        exact_dedup.DedupStore(spark, folder).add(part)
    store = exact_dedup.DedupStore(spark, folder)
    assert store.decisions().where("place = keep.place").count() == len({lower(t) for _, t, _ in ROWS})


def test_license_phrases_match_a_plain_search(docs, none):
    phrases = {t.label: t.text.split() for t in license_scan.PHRASES}
    expected = []
    for i, text, _ in ROWS:
        words = WORD.findall(lower(text))
        found = [(k, label) for k in range(len(words)) for label, p in phrases.items() if words[k:k + len(p)] == p]
        expected.append((i or 0, len(words), len(found), min(found)[0] if found else -1, max(found)[0] if found else -1,
                         ",".join(sorted({label for _, label in found}))))
    rows = license_scan.license_report(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, -1 if r.first_word is None else r.first_word,
                   -1 if r.last_word is None else r.last_word, r.base_labels) for r in rows) == sorted(expected)
    assert license_scan.license_report(none).count() == 0


def test_license_notice_reaches_its_threshold_anywhere_in_a_text(spark):
    notice = next(t for t in license_scan.NOTICES if t.label == "bsd").text.split()
    texts = [" ".join(["filler"] * k + [w for n, w in enumerate(notice) if n % 9] + ["more"] * 50) for k in range(0, 140, 7)]
    texts.append(" ".join(notice[:8]))
    rows = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {k: "bsd" if k < len(texts) - 1 else "" for k in range(len(texts))}


def test_license_notices_of_one_family_are_told_apart(spark):
    notice = ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation, either version 2 of the License, or any later version.")
    texts = [notice.format(kind) for kind in ("", "Lesser ", "Library ")]
    texts.append("Under the terms of the GNU Lesser General Public License of the Free Software Foundation")
    rows = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {0: "gpl", 1: "gpl,lgpl", 2: "gpl,lgpl", 3: "gpl,lgpl"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_overlap_matches_a_plain_search(spark, docs, block_bytes):
    items = [("p", PASSAGE), ("q", "tiny item"), ("r", None), ("s", ""), ("t", PASSAGE.split(" ", 1)[1] + " nu xi"), (None, "one two")]
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = decontaminate.mark_overlaps(docs, table, "overlap", block_bytes=block_bytes).collect()
    expected = []
    for i, text, _ in ROWS:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for name, item in items:
            parts = WORD.findall(lower(item))
            n = min(10, len(parts))
            for a in range(len(parts) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == parts[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(name))
        expected.append((i or 0, len(words), len(hit), sorted(found)))
    assert sorted((r.doc_id or 0, r.overlap.n_words, sum(s.end - s.first for s in r.overlap.spans),
                   sorted({str(m.item_id) for m in r.overlap.matches})) for r in rows) == sorted(expected)
    longest = {m.item_id: m.longest for r in rows if r.doc_id == 10 for m in r.overlap.matches}
    assert longest == {"p": 12, "t": 11}


def test_benchmark_overlap_of_empty_tables(spark, docs, none):
    items = spark.createDataFrame([], "item_id string, text string")
    assert not any(r.contaminated for r in decontaminate.overlap_report(docs, items).collect())
    assert decontaminate.overlap_report(none, items).count() == 0


def test_simhash_groups_match_all_pairs(spark, none):
    order = np.random.default_rng(3)
    words = [f"t{i}" for i in range(400)]
    texts = [None, "", " \n ", "one", "ONE", "one two"]
    for _ in range(12):
        base = order.choice(words, 300).tolist()
        for _ in range(8):
            copy = list(base)
            copy[order.integers(300)] = "changed"
            texts.append(" ".join(copy))
    rows = simhash.simhash_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {}
    for i, text in enumerate(texts):
        w = lower(text).split()
        shingles = [" ".join(w[k:k + 3]) for k in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = dict.fromkeys(prints) | {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert len(set(root.values())) < len(texts) - 20
    assert simhash.simhash_report(none).count() == 0


@pytest.mark.parametrize("words", [
    [f"t{i * i % 99_991}" for i in range(140_000)],
    ["a", "b"] * 100_000,  # its runs come in two kinds, equally often: one run more or less changes many bits
])
def test_fingerprint_counts_every_run_of_a_very_long_text(words):
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in zip(words, words[1:], words[2:])]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words).encode(), 3) == expected


def test_large_simhash_groups_are_sliced_without_losing_links(spark):
    order = np.random.default_rng(5)
    base = int(order.integers(1 << 62))
    prints = {base ^ sum(1 << int(b) for b in order.choice(64, 2, replace=False)) for _ in range(300)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, print long")
    for split in (1 << 15, 40):
        links = simhash.near_links(rows.select("print"), split_rows=split)
        assert simhash.components(links).select("component").distinct().count() == 1


def test_mix_meets_its_targets(spark):
    order = np.random.default_rng(9)
    rows = [(i, "x " * int(order.integers(0, 60)), s) for i, s in enumerate(order.choice(["a", "b", "c", None], 900, p=[.7, .2, .05, .05]))]
    mixed = mixing.mixing_report(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        s = source[r.doc_id]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
    total, left, weights, want = sum(sizes.values()), float(sum(sizes.values())), {"a": 1, "b": 2, "c": 3, None: 1}, {}
    while len(want) < 4:
        share = left / sum(w for s, w in weights.items() if s not in want)
        full = [s for s, w in weights.items() if s not in want and share * w > 3 * sizes[s]]
        for s in full or [s for s in weights if s not in want]:
            want[s] = 3.0 * sizes[s] if full else share * weights[s]
            left -= want[s] if full else 0
    assert target == pytest.approx(want) and sum(taken.values()) == pytest.approx(total, abs=4)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    firsts = [r.positions[0] for r in mixed if r.positions]
    assert firsts == sorted(firsts)


def labelled(spark, word: str):
    """Made-up documents: every third one is labelled 1 and holds ``word`` somewhere."""
    order = np.random.default_rng(1)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join([*order.choice(vocabulary, 30), *([word] * (i % 3 == 0)), *order.choice(vocabulary, 9)]), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(None, None, None), (7777, "", "s")], SCHEMA)
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(None, 1, 1), (7777, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels, {i: y for i, _, y in rows}


def test_examples_stay_within_their_bytes(spark):
    rows = [(i, i % 2, "x" * (1_000_000 if i < 4 else 10 + i)) for i in range(40)] + [(40, 0, None)]
    sample = spark.createDataFrame(rows, "id long, label int, text string").repartition(3)

    def copy(batch):
        return {"a": pa.array([(t or "").encode() for t in batch.column("text").to_pylist()], pa.binary())}

    everything = encoded_examples(sample, copy, ("a",), 10_000_000)
    assert [(a.as_py().decode(), y.as_py()) for a, y in everything] == [(t or "", y) for _, y, t in rows]
    assert [(a.as_py().decode(), y.as_py()) for a, y in encoded_examples(sample, copy, ("a",), 20_000)] == [
        (t or "", y) for i, y, t in rows if i >= 4]
    assert encoded_examples(sample.limit(0), copy, ("a",), 20_000) == []


def test_training_rows_are_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(i % 40 if i < 80 else 7, None if i % 3 else f"text {i}", "s") for i in range(500)], SCHEMA).repartition(5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    rows = training_rows(docs, labels, "toxic", folds=1000, fold=999, max_rows=60).collect()
    assert len(rows) == len({r.id for r in rows}) == 40
    assert all(r.label == r.id % 2 for r in rows) and next(r.text for r in rows if r.id == 7)
    assert rows and sorted(training_rows(docs.repartition(2), labels, "toxic", 1000, 999, 60).collect(), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("report", [toxicity.toxicity_report, quality.quality_report])
def test_classifiers_on_held_out_documents(spark, none, report):
    docs, labels, truth = labelled(spark, "vile%%%" if report is toxicity.toxicity_report else "%%% ### %%% ### %%%")
    rows = report(docs, labels).collect()
    assert len(rows) == 902 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert 100 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.95
    assert report(none, labels.limit(0)).count() == 0


def test_stages_keep_rows_and_clashing_columns(spark, docs, none):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([("p", PASSAGE)], "item_id string, text string")
    stages = {
        "toxicity": (lambda d: toxicity.without_toxic(d, labels), len(ROWS)),
        "copies": (exact_dedup.without_copies, len({lower(t) for _, t, _ in ROWS})),
        "near copies": (simhash.without_near_duplicates, None),
        "benchmark": (lambda d: decontaminate.without_benchmark(d, items), len(ROWS) - 2),
        "mix": (mixing.in_training_order, None),
    }
    for name, (stage, count) in stages.items():
        for table in (docs, clashing(docs)):
            out = stage(table)
            assert out.columns[:len(table.columns)] == table.columns, name
            assert count in (None, out.count()), name
            assert out.count() > 5, name
        assert stage(none).count() == 0, name
