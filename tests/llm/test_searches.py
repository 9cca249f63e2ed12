"""Similar shingle sets, spelling variants and repeated passages, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardgrid.llm import bloom, repeats, shingle_join, spelling

SCHEMA = "doc_id long, text string"
# Made up for the tests: nulls in every column, blank and very short texts, repeated rows and ids.
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "One two"), (9005, "one\u000btwo"), (9005, "one TWO"), (None, "one two three four five"),
       (9006, "one two three four five"), (None, None), (9007, "a" * 3000 + " b c d e"), (9008, "ÀÉ ÷× naïve naïve naive naïve naive NAIVE")]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def near_copies(rng: random.Random) -> list[tuple[int | None, str | None]]:
    docs = []
    for _ in range(40):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 7, 9, 12, 20, 60, 200, 700]))]
        for _ in range(rng.choice([1, 2, 6, 12])):
            words = list(base)
            for _ in range(rng.randrange(2 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"z{rng.randrange(5)}"
            docs.append((len(docs), " ".join(words[:len(words) - rng.randrange(2)])))
    return docs + ODD


def plain_components(docs, size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in docs:
        words = words_of((text or "").encode().lower().decode())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    ids = defaultdict(list)
    for (doc_id, _), r in zip(docs, root):
        ids[r] += [doc_id] if doc_id is not None else []
    return sorted(((d, len(s), min(ids[r], default=None)) for (d, _), s, r in zip(docs, sets, root)), key=repr)


@pytest.mark.parametrize("family_shingles", [shingle_join.FAMILY_SHINGLES, 900])
def test_shingle_groups_match_all_pairs(spark, family_shingles):
    docs = near_copies(random.Random(5))
    found = shingle_join.shingle_report(spark.createDataFrame(docs, SCHEMA).repartition(4), family_shingles=family_shingles).collect()
    assert sorted(map(tuple, found), key=repr) == plain_components(docs, 4, 85)
    assert shingle_join.shingle_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_always_share_a_part():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 57, 90, 200, 1000]:
        for _ in range(30):
            first = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            second = np.unique(np.append(first[rng.permutation(len(first))[size * 2 // 25:]], rng.integers(0, 1 << 63, size * 2 // 25).astype(np.uint64)))
            common = len(np.intersect1d(first, second))
            if 100 * common < 85 * (len(first) + len(second) - common) or np.array_equal(first, second):
                continue
            found = False
            for step in (0, 1):
                keys, text, spare = shingle_join.part_keys(np.concatenate([first, second]), np.array([0, len(first), len(first) + len(second)]), 85, step)
                a, b = (sorted(keys[text == k].tolist()) for k in (0, 1))
                found |= bool(set(a[:len(a) - spare[0]]) & set(b[:len(b) - spare[1]]))
            assert found


def plain_forms(counts: Counter) -> list[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = defaultdict(set)
    for w in known:
        edits = {w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + chr(c) + w[i + 1:] for i in range(len(w)) for c in spelling.LETTERS}
        for other in edits & known.keys() - {w}:
            near[w].add(other)
            near[other].add(w)
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda x: (-known[x], x), default=None)
        form[w] = best if best and known[best] >= 2 * n else None
    out = []
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), known.get(form[w])))
    return sorted(out)


def test_spelling_forms_match_all_edits(spark, monkeypatch):
    rng = random.Random(2)
    stems, texts = ["letter", "better", "setter", "naïve", "façade", "aabbcc", "cooperate", "ÿÿÿÿÿ"], []
    for k in range(120):
        words = []
        for _ in range(60):
            word = rng.choice(stems[:1 + k % len(stems)])
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "e", "t", "é", word[at] * 2]) + word[at + 1:]
            words.append(word.upper() if rng.random() < 0.1 else word)
        texts.append((k, rng.choice([" ", "-", "1"]).join(words)))
    docs = texts + ODD
    counts = Counter(run for _, text in docs for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    for blocks in (bloom.MAX_BLOCKS, 3):  # full filters let more through, and nothing changes
        monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
        found = spelling.spelling_report(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
        assert sorted(map(tuple, found)) == plain_forms(counts)
    assert spelling.spelling_report(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.add((start, stop + period, period))
            start = stop + 1
    return sorted((s, e, q) for s, e, q in found if not any((s, e) == (a, b) and p < q for a, b, p in found))


def looping(rng: random.Random) -> list[int]:
    words: list[int] = []
    kinds, size = rng.choice([1, 2, 3, 30]), rng.choice([0, 5, 20, 60, 150])
    while len(words) < size:
        part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 8))]
        words += part * rng.choice([1, 1, 2, 5, 9]) + part[:rng.randrange(len(part))]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        docs = [looping(rng) for _ in range(rng.randrange(1, 5))]
        docs += docs[:rng.randrange(2)]  # copies share the grammar's symbols
        rows = np.append(0, np.cumsum([len(d) for d in docs])).astype(np.int64)
        expected = [(s + r, e + r, q) for d, r in zip(docs, rows.tolist()) for s, e, q in plain_runs(d)]
        assert list(map(tuple, repeats.find_runs(np.array(sum(docs, []), np.int64), rows).tolist())) == expected


def test_long_loops_take_no_quadratic_time():
    assert repeats.find_runs(np.zeros(200_000, np.int64), np.array([0, 200_000])).tolist() == [[0, 200_000, 1]]
    assert repeats.find_runs(np.arange(400_000) % 70_000, np.array([0, 400_000])).tolist() == [[0, 400_000, 70_000]]


@pytest.mark.parametrize("block_words", [repeats.BLOCK_WORDS, 100])
def test_repeat_report_drops_what_runs_repeat(spark, block_words):
    rng = random.Random(4)
    docs = [(k, "  ".join(f"W{w}" for w in looping(rng))) for k in range(60)] + ODD
    expected = []
    for doc_id, text in docs:
        words = words_of(text)
        runs = [(s, e - s, q) for s, e, q in plain_runs(words)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), hashlib.sha256(kept).hexdigest(), kept.decode()))
    frame = spark.createDataFrame(docs, SCHEMA).repartition(3)
    found = repeats.repeat_report(frame, block_words, with_text=True)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert repeats.repeat_report(frame).columns == found.columns[:-1]
    assert repeats.repeat_report(spark.createDataFrame([], SCHEMA)).count() == 0
