"""Groups of documents whose sets of word shingles are nearly the same, by T-occurrence search.

Two sets that reach the Jaccard threshold differ in few shingles.  The range of
shingle hashes is therefore cut into more parts than that; some parts are then
the same in both sets.  Sets with an equal part are gathered in families, and
only families are searched.

Within a family each set is a query against inverted lists.  Its longest lists
are set aside, the others are merged, and documents that occur often enough in
them are looked up in the long lists by binary search until their overlap is
known (DivideSkip).
"""

from __future__ import annotations

from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bloom import bloom_filter, known
from .components import components
from .storage import staged, with_row
from .words import MIX, NOT_BLANK, Words, text_blocks

FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64)], np.uint64)
HALF = np.uint64(32)
CLASS_GROWTH = 1.5
FAMILY_SHINGLES = 2 << 20
PROBE_COST = 0.01


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, and where each text's hashes begin.

    A text of fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    words = Words(data, offsets, NOT_BLANK)
    text, at = words.texts(), np.arange(len(words))
    end = words.rows[text + 1]
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        has = np.flatnonzero(at + k < end)
        total[has] += words.hashes[has + k] * FACTORS[k]
    whole = (at + size <= end) | (at == words.rows[text])
    hashes, text = mixed(total[whole]), text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], np.searchsorted(text[first], np.arange(len(offsets)))


def size_classes(largest: int) -> np.ndarray:
    """First set size of each class; sets that can be similar are in the same or in adjoining classes."""
    bounds = [1]
    while bounds[-1] <= 2 * largest + 2:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_GROWTH)))
    return np.array(bounds)


def part_keys(hashes: np.ndarray, rows: np.ndarray, percent: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, text) of the parts of each set, and how many of its keys each text can spare.

    ``step`` 0 cuts sets as their own size class asks, 1 as the next larger one
    does.  Any two different sets of at least ``percent`` similarity share a key
    in one of these ways, even if each leaves out as many of its keys as it can
    spare, the last in any order that holds for all texts.

    A key stands for all shingles of one part.  Sets with so many empty parts
    that these might be the only equal ones also get their first shingles as
    keys: similar sets must have one of those in common.
    """
    sizes = np.diff(rows)
    text, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(hashes)) - np.repeat(rows[:-1], sizes)
    bounds = size_classes(int(sizes.max(initial=0)))
    kind = np.maximum(np.searchsorted(bounds, sizes, "right") - 1 + step, 0)
    differ = 2 * (bounds[kind + 1] - 1) * (100 - percent) // (100 + percent)
    parts = differ + 2 + differ // 4
    wanted = (differ > 0) & (sizes > 0)
    if step:
        wanted &= sizes * 100 // percent >= bounds[kind]
    mine = np.flatnonzero(wanted[text])
    if not len(mine):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    t = text[mine]
    part = (hashes[mine] >> HALF) * parts[t].astype(np.uint64) >> HALF
    begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (t[1:] != t[:-1])))
    label = (kind[t[begins]].astype(np.uint64) << HALF) + part[begins]
    keys = mixed(np.add.reduceat(mixed(hashes[mine] * FACTORS[1]), begins) + mixed(label * FACTORS[2]))
    spare = np.bincount(t[begins], minlength=len(sizes)) - differ - 1
    ahead = np.flatnonzero((wanted & (spare < 0))[text] & (place <= (sizes * (100 - percent) // 100)[text]))
    keys, text = np.append(keys, mixed(hashes[ahead] * FACTORS[3])), np.append(t[begins], text[ahead])
    order = np.argsort(text, kind="stable")
    return keys[order], text[order], np.maximum(spare, 0)


def with_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(row, doc_id, node, n_shingles, keys, spare) of ``docs`` (row, doc_id, text).

    ``node`` is a 64-bit digest of the whole set, null for an empty one.
    ``keys`` and ``spare`` have an entry for each way of cutting the set.
    """
    def run(batches):
        for batch in batches:
            for first, stop, data, offsets in text_blocks(batch.column(2)):
                hashes, rows = shingle_sets(data, offsets, size)
                sizes = np.diff(rows)
                total = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mixed(hashes * FACTORS[4]), out=total[1:])
                node = mixed(total[rows[1:]] - total[rows[:-1]] + sizes.astype(np.uint64))
                columns = [batch.column(0).slice(first, stop - first), batch.column(1).slice(first, stop - first),
                           pa.array(node.view(np.int64), mask=sizes == 0), pa.array(sizes)]
                for step in (0, 1):
                    keys, text, spare = part_keys(hashes, rows, percent, step)
                    begins = np.searchsorted(text, np.arange(len(sizes) + 1))
                    columns += [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(keys.view(np.int64))), pa.array(spare)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "node", "n_shingles", "keys0", "spare0", "keys1", "spare1"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select("row", "doc_id", "text").mapInArrow(
        run, f"row {kinds['row']}, doc_id {kinds['doc_id']}, node bigint, n_shingles bigint, "
             "keys0 array<bigint>, spare0 bigint, keys1 array<bigint>, spare1 bigint")


def family_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that hold together all sets with a common key.

    Each set leaves out the most frequent keys it can spare, so a passage that
    many documents quote doesn't tie them together.  Most keys occur once;
    only the others, known by a filter, are looked at again.
    """
    keys = sets.select(F.explode(F.concat("keys0", "keys1")).alias("key"))
    shared = staged(keys.groupBy("key").count().where("count > 1"), "shared-keys")
    wanted = sets.sparkSession.sparkContext.broadcast(bloom_filter(shared.select("key")))

    def run(batches):
        for batch in batches:
            node = batch.column(0).to_numpy(zero_copy_only=False)
            for step in (0, 1):
                lists = batch.column(1 + 2 * step)
                key = lists.flatten().to_numpy()
                text = np.repeat(np.arange(len(node)), np.diff(lists.offsets.to_numpy()))
                hit = known(wanted.value, key.view(np.uint64))
                key, text = key[hit], text[hit]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node[text]), pa.array(np.full(len(key), step)),
                                                  batch.column(2 + 2 * step).take(pa.array(text))], ["key", "node", "step", "spare"])

    keyed = (sets.where("node is not null").select("node", "keys0", "spare0", "keys1", "spare1")
             .mapInArrow(run, "key bigint, node bigint, step bigint, spare bigint").distinct().join(shared, "key"))
    # As many rows as a set has parts.
    place = F.row_number().over(Window.partitionBy("node", "step").orderBy(F.desc("count"), F.desc("key")))
    kept = staged(keyed.withColumn("place", place).where("place > spare").select("key", "node"), "kept-keys")
    hubs = kept.groupBy("key").agg(F.min("node").alias("hub"))
    return kept.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all of ``sets`` (distinct values each) with at least ``percent`` Jaccard similarity.

    Documents already connected with the query are not looked up again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    count = len(order)
    lists = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    text = np.repeat(np.arange(count), sizes)
    rows = np.append(0, np.cumsum(sizes))
    postings = np.sort(lists * count + text)  # each list's documents, smallest set first
    begins = np.searchsorted(postings, np.arange(lists.max(initial=-1) + 1) * count)
    root, links = np.arange(count), []
    for query in range(1, count):
        size = int(sizes[query])
        low = int(np.searchsorted(sizes, -(-size * percent // 100)))  # smaller sets can't be similar
        if low >= query:
            continue
        mine = lists[rows[query]:rows[query + 1]]
        start = begins[mine]
        length = np.searchsorted(postings, mine * count + query) - start
        need = -(-size * percent // 100)
        long_lists = min(need - 1, int(need / (PROBE_COST * log2(max(int(length.max()), 2)) + 1)))
        by_length = np.argsort(length, kind="stable")
        short, probed = by_length[:size - long_lists], np.sort(mine[by_length[size - long_lists:]])
        ends = np.cumsum(length[short])
        place = np.arange(ends[-1]) + np.repeat(start[short] - ends + length[short], length[short])
        # The lists are sorted runs, which a stable sort merges.
        merged = np.sort(postings[place] % count, kind="stable")
        edge = np.flatnonzero(np.append(True, merged[1:] != merged[:-1])) if len(merged) else np.zeros(0, int)
        found, seen = merged[edge], np.diff(np.append(edge, len(merged)))
        enough = (found >= low) & (seen >= need - long_lists)
        found, seen = found[enough], seen[enough]
        best = np.argsort(-seen, kind="stable")
        found, seen, width = found[best], seen[best], 4
        while len(found):
            asked = found[:width]
            wanted = probed[None, :] * count + asked[:, None]
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            common = seen[:width] + (postings[at] == wanted).sum(1)
            for other in asked[common * 100 >= percent * (size + sizes[asked] - common)].tolist():
                if root[other] != root[query]:
                    links.append((order[query], order[other]))
                    root[root == root[other]] = root[query]
            found, seen, width = found[width:], seen[width:], width * 4
            open_ = root[found] != root[query]
            found, seen = found[open_], seen[open_]
    return links


def searched_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets among ``members`` (row, node, family, slices).

    Only texts of ``docs`` (row, text) that a filter of the members' rows lets
    through are cut into shingles and sent on.  A family of several slices is
    searched two slices at a time.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_filter(members.select(F.xxhash64("row"))))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(known(wanted.value, batch.column(0).to_numpy().view(np.uint64))))
            for first, stop, data, offsets in text_blocks(batch.column(2)):
                hashes, rows = shingle_sets(data, offsets, size)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, stop - first), lists], ["row", "hashes"])

    def search(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        links = np.array(similar_links([h.values.to_numpy() for h in table["hashes"]], percent), int).reshape(-1, 2)
        return pa.table({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    kind = docs.schema["row"].dataType.simpleString()
    sets = docs.select(F.xxhash64("row"), "row", "text").mapInArrow(run, f"row {kind}, hashes array<bigint>").join(members, "row")
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(F.least(k, own).alias("x"), F.greatest(k, own).alias("y")))
    return (sets.select("node", "family", "hashes", F.explode(meetings).alias("meeting"))
            .groupBy("family", "meeting").applyInArrow(search, "a bigint, b bigint"))


def shingle_report(docs: DataFrame, size: int = 4, percent: int = 85, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    Jaccard similarity reach; a null doc_id is it only where a component has no
    other.  Null and blank texts have no shingles and no links.  Shingles and
    sets are compared by 64-bit hashes.
    """
    marked = with_row(docs.select("doc_id", "text"), "row")
    sets = staged(with_sets(marked, size, percent), "shingle-sets")
    families = staged(components(family_links(sets)).withColumnRenamed("component", "family"), "families")
    members = staged(sets.join(families, "node").groupBy("node", "family").agg(F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles")),
                     "family-members")
    slices = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / family_shingles).cast("int").alias("slices"))
    links = searched_links(marked, members.join(slices, "family").drop("n_shingles"), size, percent)
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    named = staged(nodes.join(components(links), "node", "left")
                   .select("node", "smallest", F.coalesce("component", "node").alias("component")), "named-sets")
    least = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_node = staged(named.join(least, "component").select("node", "component_id"), "set-components")
    return sets.select("doc_id", "n_shingles", "node").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
