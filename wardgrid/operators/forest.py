"""Random forests for two classes that grow out to pure leaves on large tables.

A deep tree has most of its nodes near the leaves, where each holds few rows.
Summing up such nodes over all partitions costs far more than their rows do,
so only nodes too large for one task are split that way.  The rows of every
other node meet in one task, which grows the whole subtree under it.  Values
are compared in up to 32 bins a feature, cut at quantiles of a bounded sample.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
CUT_ROWS = 10_000
NODE_BYTES = 64 << 20  # binned features of a node that one task grows
PASS_BYTES = 128 << 20  # sums of large nodes that a task holds at once
CELLS = 1 << 20  # values counted in one step


class Tree(NamedTuple):
    """Nodes by number, the root first: rows above ``cut`` go to ``left`` + 1; leaves have feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` reaches."""
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows):
            node = at[rows]
            inner = self.feature[node] >= 0
            rows, node = rows[inner], node[inner]
            at[rows] = self.left[node] + (x[rows, self.feature[node]] > self.cut[node])
        return at


def _histogram(x, rows, place, chosen, label, weight, count):
    """Weight of each class, and number of draws, per node, chosen feature and bin."""
    k, m = chosen.shape
    cells = k * m * BINS
    mass, drawn = np.zeros(2 * cells), np.zeros(cells)
    step = max(1, CELLS // m)
    for i in range(0, len(rows), step):
        r, p = rows[i:i + step], place[i:i + step]
        cell = (x[r[:, None], chosen[p]] + (p[:, None] * m + np.arange(m)) * BINS).ravel()
        drawn += np.bincount(cell, np.repeat(count[r], m), cells)
        mass += np.bincount(2 * cell + np.repeat(label[r], m), np.repeat(weight[r], m), 2 * cells)
    return mass.reshape(k, m, BINS, 2), drawn.reshape(k, m, BINS)


def _best_splits(mass, drawn, min_count):
    """Per node: gain (0 without a split), place of the chosen feature, last bin on the left, sums of the left side."""
    k, m = mass.shape[:2]
    left, n_left = mass.cumsum(2)[:, :, :-1], drawn.cumsum(2)[:, :, :-1]
    total, n = mass[:, :1].sum(2, keepdims=True), drawn[:, :1].sum(2, keepdims=True)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        purity = (left ** 2).sum(-1) / left.sum(-1) + (right ** 2).sum(-1) / right.sum(-1)
    allowed = (n_left >= min_count) & (n - n_left >= min_count)
    total = total[:, 0, 0]
    gain = np.where(allowed, purity - ((total ** 2).sum(-1) / total.sum(-1))[:, None, None], 0).reshape(k, -1)
    best = gain.argmax(1)
    gain, node = gain[np.arange(k), best], np.arange(k)
    feature, cut = np.divmod(best, BINS - 1)
    gain = np.where(gain > 1e-9 * total.sum(-1), gain, 0)
    return gain, feature, cut, np.column_stack([left[node, feature, cut], n_left[node, feature, cut]])


def _choose(rng, nodes: int, n_features: int, m: int) -> np.ndarray:
    if m == n_features:
        return np.tile(np.arange(m), (nodes, 1))
    return np.argpartition(rng.random((nodes, n_features), dtype=np.float32), m, axis=1)[:, :m]


def _grow(x, label, weight, count, rng, m, depth, min_count):
    """The tree of these rows, level by level, and the gain of each feature."""
    gains, levels, nodes = np.zeros(x.shape[1]), [], 1
    rows, place = np.arange(len(x)), np.zeros(len(x), np.int64)
    total = np.array([[weight[label == 0].sum(), weight[label == 1].sum(), count.sum()]])
    while len(total):
        feature, cut, left = np.full(len(total), -1), np.zeros(len(total), np.int64), np.zeros(len(total), np.int64)
        levels.append((feature, cut, left, total[:, 1] / total[:, :2].sum(1)))
        ready = np.flatnonzero((total[:, :2].min(1) > 0) & (total[:, 2] >= 2 * min_count) & (len(levels) <= depth))
        # Rows stay sorted by node, so that a stretch of nodes is a stretch of rows.
        ends = np.searchsorted(place, np.arange(len(total) + 1))
        sides = np.zeros((len(total), 3))
        step = max(1, CELLS // (m * BINS))
        for i in range(0, len(ready), step):
            some = ready[i:i + step]
            sizes = ends[some + 1] - ends[some]
            at = np.repeat(np.arange(len(some)), sizes)
            mine = rows[np.arange(len(at)) - np.repeat(sizes.cumsum() - sizes, sizes) + np.repeat(ends[some], sizes)]
            chosen = _choose(rng, len(some), x.shape[1], m)
            gain, f, c, side = _best_splits(*_histogram(x, mine, at, chosen, label, weight, count), min_count)
            good = gain > 0
            f = chosen[np.arange(len(some)), f]
            feature[some[good]], cut[some[good]], sides[some[good]] = f[good], c[good], side[good]
            np.add.at(gains, f[good], gain[good])
        split = feature >= 0
        order = split.cumsum() - 1
        left[split] = nodes + 2 * order[split]
        nodes += 2 * split.sum()
        on = split[place]
        rows, place = rows[on], place[on]
        place = 2 * order[place] + (x[rows, feature[place]] > cut[place])
        by_node = np.argsort(place, kind="stable")
        rows, place = rows[by_node], place[by_node]
        total = np.stack([sides[split], total[split] - sides[split]], 1).reshape(-1, 3)
        # What rounding leaves of a class without rows must not count as a row.
        pure = np.bincount(2 * place + label[rows], minlength=2 * len(total)).reshape(-1, 2) == 0
        total[:, :2][pure] = 0
    return Tree(*(np.concatenate(part) for part in zip(*levels))), gains


def _pack(array: np.ndarray, kind: str) -> bytes:
    return zlib.compress(array.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


@dataclass
class _Top:
    """The nodes of a tree that were split over all partitions, while it grows."""

    nodes: list = field(default_factory=lambda: [[-1, 0, 0, 0.5]])
    depth: dict = field(default_factory=lambda: {0: 0})
    gains: dict = field(default_factory=dict)
    ready: set = field(default_factory=lambda: {0})  # leaves that a task can grow

    def tree(self) -> Tree:
        feature, cut, left, value = zip(*self.nodes)
        return Tree(np.array(feature), np.array(cut), np.array(left), np.array(value, float))


@dataclass(frozen=True)
class Forest:
    """Settings of a forest; ``fit`` learns ``label`` (0 or 1) from ``features_vec``.

    Every tree draws each row a Poisson number of times, with mean
    ``subsampling``, that depends on the row's ``key`` alone (on its features
    where the rows have no such column).
    """

    weight: str
    n_trees: int = 100
    max_depth: int = 30
    seed: int = 42
    min_instances: int = 1
    subsampling: float = 1.0
    feature_subset: str = "sqrt"
    key: str = "stay_id"
    node_bytes: int = NODE_BYTES

    def fit(self, rows: DataFrame) -> ForestModel:
        x = vector_to_array("features_vec", "float32")
        data = rows.select(F.xxhash64(self.key if self.key in rows.columns else x).alias("id"), F.col("label").cast("int").alias("label"),
                           F.col(self.weight).cast("double").alias("weight"),
                           x.alias("x"))
        n = rows.count()
        cuts = self._cuts(data, n)
        share = math.sqrt(len(cuts)) / len(cuts) if self.feature_subset == "sqrt" else float(self.feature_subset)
        m = min(len(cuts), max(1, math.ceil(share * len(cuts) - 1e-9)))
        tops = self._split_large_nodes(data, cuts, m, n)
        return self._finish(self._subtrees(data, cuts, m, tops), cuts, tops)

    def _cuts(self, data: DataFrame, n: int) -> np.ndarray:
        """Up to 31 cuts a feature between values of about 10,000 rows; unused ones are infinite."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            x = np.concatenate([_matrix(b) for b in batches if b.num_rows])
            cuts = np.full((x.shape[1], BINS - 1), np.inf, np.float32)
            for f, column in enumerate(np.sort(x, axis=0).T):
                values = np.unique(column)
                if len(values) > BINS:
                    values = np.unique(column[np.arange(BINS) * (len(column) - 1) // (BINS - 1)])
                cuts[f, :len(values) - 1] = (values[1:] + values[:-1]) / 2
            yield pa.record_batch({"cuts": [cuts.tobytes()]})

        part = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < math.ceil(1_000_003 * min(1, CUT_ROWS / n))
        sample = data.where(part) if n > CUT_ROWS else data
        # Read to the end: Spark starts a new Python worker after one that was left early.
        found, = sample.select("x").repartition(1).mapInArrow(find, "cuts binary").collect()
        return np.frombuffer(found["cuts"], np.float32).reshape(-1, BINS - 1)

    def _drawn(self, batches: Iterator[pa.RecordBatch], cuts: np.ndarray):
        """Binned rows of each batch, and what a tree draws of them."""
        odds = np.cumsum([math.exp(-self.subsampling) * self.subsampling ** k / math.factorial(k) for k in range(16)])
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch)
            x = np.empty(values.shape, np.uint8)
            for f, cut in enumerate(cuts):
                x[:, f] = np.searchsorted(cut, values[:, f])
            ids, label, weight = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "weight"))

            def draw(tree: int, ids=ids):
                h = ids.view(np.uint64) + np.uint64((self.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
                h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                count = np.searchsorted(odds, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, side="right")
                rows = np.flatnonzero(count)
                return rows, count[rows]

            yield x, ids, label, weight, draw

    def _split_large_nodes(self, data: DataFrame, cuts: np.ndarray, m: int, n: int) -> list[_Top]:
        """Split nodes over all partitions until each fits one task."""
        tops = [_Top() for _ in range(self.n_trees)]
        limit = max(2, self.node_bytes // len(cuts))
        large = [(t, 0) for t in range(self.n_trees)] if n * self.subsampling > limit else []
        at_once = max(1, PASS_BYTES // (m * BINS * 24))
        while large:
            now, large = large[:at_once], large[at_once:]
            chosen = {(t, node): _choose(np.random.default_rng([self.seed, t, node, 0]), 1, len(cuts), m) for t, node in now}
            for r in self._large_splits(data, cuts, chosen, {t: tops[t].tree() for t, _ in now}):
                top = tops[r["tree"]]
                top.ready.discard(r["node"])
                node, sides = top.nodes[r["node"]], np.array(r["sides"]).reshape(2, 3)
                node[3] = sides[:, 1].sum() / sides[:, :2].sum()
                if r["gain"] <= 0:
                    continue
                node[:3] = r["feature"], r["cut"], len(top.nodes)
                top.gains[r["feature"]] = top.gains.get(r["feature"], 0) + r["gain"]
                for side in sides:
                    child, depth = len(top.nodes), top.depth[r["node"]] + 1
                    top.nodes.append([-1, 0, 0, side[1] / side[:2].sum()])
                    top.depth[child] = depth
                    if depth < self.max_depth and side[:2].min() > 1e-9 * side[:2].sum():
                        if side[2] > limit:
                            large.append((r["tree"], child))
                        else:
                            top.ready.add(child)
        return tops

    def _large_splits(self, data: DataFrame, cuts: np.ndarray, chosen: dict, trees: dict[int, Tree]) -> list:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {}
            for x, _, label, weight, draw in self._drawn(batches, cuts):
                for t, tree in trees.items():
                    rows, count = draw(t)
                    leaf, drawn = tree.leaves(x[rows]), np.zeros(len(x))
                    drawn[rows] = count
                    for node in (node for tree_, node in chosen if tree_ == t):
                        mine = rows[leaf == node]
                        part = _histogram(x, mine, np.zeros(len(mine), np.int64), chosen[t, node], label, weight * drawn, drawn)
                        found[t, node] = [a + b for a, b in zip(found[t, node], part)] if (t, node) in found else part
            for (t, node), (mass, drawn) in found.items():
                yield pa.record_batch({"tree": pa.array([t], pa.int32()), "node": pa.array([node], pa.int32()),
                                       "mass": [mass.tobytes()], "drawn": [drawn.tobytes()]})

        def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            mass = sum(np.frombuffer(b) for b in parts["mass"]).reshape(1, m, BINS, 2)
            drawn = sum(np.frombuffer(b) for b in parts["drawn"]).reshape(1, m, BINS)
            gain, f, cut, side = _best_splits(mass, drawn, self.min_instances)
            total = np.append(mass[0, 0].sum(0), drawn[0, 0].sum())
            return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "gain": gain, "feature": chosen[key][0, f], "cut": cut,
                                 "sides": [[*side[0], *(total - side[0])]]})

        m = next(iter(chosen.values())).shape[1]
        parts = data.mapInArrow(sums, "tree int, node int, mass binary, drawn binary")
        return parts.groupBy("tree", "node").applyInPandas(
            split, "tree int, node int, gain double, feature int, cut int, sides array<double>").collect()

    def _subtrees(self, data: DataFrame, cuts: np.ndarray, m: int, tops: list[_Top]) -> DataFrame:
        """Bring the rows of each remaining node together and grow what is under it."""
        trees = [(top.tree(), sorted(top.ready), top.depth) for top in tops]
        row = np.dtype([("id", np.int64), ("weight", np.float64), ("label", np.uint8), ("count", np.uint8), ("x", np.uint8, (len(cuts),))])

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            dealt, size = [], 0
            for x, ids, label, weight, draw in self._drawn(batches, cuts):
                for t, (tree, ready, _) in enumerate(trees):
                    rows, count = draw(t)
                    leaf = tree.leaves(x[rows])
                    for node in ready:
                        here = leaf == node
                        mine = np.empty(here.sum(), row)
                        if not len(mine):
                            continue
                        r = rows[here]
                        mine["id"], mine["weight"], mine["label"], mine["count"], mine["x"] = ids[r], weight[r], label[r], count[here], x[r]
                        dealt.append((t, node, mine.tobytes()))
                        size += mine.nbytes
                        if size > 8 << 20:
                            yield _batch(dealt)
                            dealt, size = [], 0
            if dealt:
                yield _batch(dealt)

        def grow(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            t, node = int(key[0]), int(key[1])
            mine = np.concatenate([np.frombuffer(b, row) for b in parts["rows"]])
            mine = mine[np.argsort(mine["id"], kind="stable")]
            count = mine["count"].astype(float)
            tree, gains = _grow(np.ascontiguousarray(mine["x"]), mine["label"].astype(np.int64), mine["weight"] * count, count,
                                np.random.default_rng([self.seed, t, node, 1]), m, self.max_depth - trees[t][2][node], self.min_instances)
            return pd.DataFrame({"tree": [t], "node": [node], "feature": [_pack(tree.feature, "i4")], "cut": [_pack(tree.cut, "u1")],
                                 "value": [_pack(tree.value, "f4")], "gains": [_pack(gains, "f8")]})

        return data.mapInArrow(deal, "tree int, node int, rows binary").groupBy("tree", "node").applyInPandas(
            grow, "tree int, node int, feature binary, cut binary, value binary, gains binary")

    def _finish(self, subtrees: DataFrame, cuts: np.ndarray, tops: list[_Top]) -> ForestModel:
        """Put the subtrees under their nodes; bins become values again."""
        parts = {t: [] for t in range(self.n_trees)}
        for r in subtrees.collect():
            parts[r["tree"]].append(r)
        trees, importances = [], np.zeros(len(cuts))
        for t, top in enumerate(tops):
            pieces, gains = [top.tree()], np.zeros(len(cuts))
            for f, gain in top.gains.items():
                gains[f] += gain
            size = len(top.nodes)
            for r in sorted(parts[t], key=lambda r: r["node"]):
                feature, cut, value = _unpack(r["feature"], "i4"), _unpack(r["cut"], "u1"), _unpack(r["value"], "f4")
                gains += _unpack(r["gains"], "f8")
                # Children follow in the order of their parents; the subtree's root takes the place of the node.
                left = np.where(feature >= 0, size + 2 * ((feature >= 0).cumsum() - 1), 0)
                for whole, part in zip(pieces[0], (feature, cut, left, value)):
                    whole[r["node"]] = part[0]
                pieces.append(Tree(feature[1:], cut[1:], left[1:], value[1:]))
                size += len(feature) - 1
            feature, cut, left, value = (np.concatenate(part) for part in zip(*pieces))
            trees.append(Tree(feature.astype(np.int32), cuts[np.maximum(feature, 0), cut], left.astype(np.int32), value.astype(np.float32)))
            importances += gains / (gains.sum() or 1)
        return ForestModel(trees, importances / (importances.sum() or 1))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _batch(dealt: list) -> pa.RecordBatch:
    tree, node, rows = zip(*dealt)
    return pa.record_batch({"tree": pa.array(tree, pa.int32()), "node": pa.array(node, pa.int32()), "rows": pa.array(rows, pa.binary())})


@dataclass(frozen=True)
class ForestModel:
    """Fitted trees, and the share of each feature in what their splits gained."""

    trees: list[Tree]
    importances: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``probability`` of both classes, the mean over all trees."""
        trees = self.trees

        @F.pandas_udf("double")
        def positive(features: pd.Series) -> pd.Series:
            x = np.stack(features.to_list()) if len(features) else np.zeros((0, 1), np.float32)
            return pd.Series(sum(tree.value[tree.leaves(x)].astype(float) for tree in trees) / len(trees))

        p = positive(vector_to_array("features_vec", "float32"))
        return rows.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree to ``data`` under ``path``, replacing an older model."""
        columns = {name: [getattr(tree, name) for tree in self.trees] for name in Tree._fields}
        table = pa.table({"tree": range(len(self.trees)), **columns, "importances": [self.importances] * len(self.trees)})
        spark.createDataFrame(table).write.mode("overwrite").parquet(f"{path}/data")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        rows = spark.read.parquet(f"{path}/data").toArrow().sort_by("tree")
        columns = [[np.asarray(v.values) for v in rows[name]] for name in (*Tree._fields, "importances")]
        return cls([Tree(*arrays) for arrays in zip(*columns[:-1])], columns[-1][0])
