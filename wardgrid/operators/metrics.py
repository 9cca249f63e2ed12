"""Exact evaluation metrics over scored rows, as Spark aggregations.

Input rows carry group columns (e.g. model), a 0/1 ``label`` and a ``score``.
Everything starts from per-(group, score) positive and negative counts, which
combine partially before the shuffle.  Curves need cumulative counts in score
order; these come from slices of the distinct scores (a small table of slice
totals gives each slice's offset) plus a window inside each slice, so no group is
ever sorted whole in one task.  Ties enter together, so results never depend
on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardgrid.operators.ranking import value_slices

# 0.975 quantile of Student's t distribution with 1,000 degrees of freedom.
T_975_DF1000 = 1.9623390808264074


def score_counts(scored: DataFrame, groups: Sequence[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """(groups, score, pos, neg): label counts per distinct score."""
    y = F.col(label).cast("long")
    return (scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*groups, score)
            .agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")))


def cumulative(counts: DataFrame, groups: Sequence[str], score: str = "score",
               descending: bool = False, bounded: bool = False) -> DataFrame:
    """Add ``cum_pos``/``cum_neg``: counts of rows at or before each score in the order.

    With ``bounded`` (groups known to be small, e.g. one bootstrap resample)
    a plain per-group window is used; otherwise slices keep every sort small.
    """
    order = F.col(score).desc() if descending else F.col(score).asc()
    if bounded:
        w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return counts.withColumn("cum_pos", F.sum("pos").over(w)).withColumn("cum_neg", F.sum("neg").over(w))
    x = value_slices(counts, groups, score)
    totals = x.groupBy(*groups, "_slice").agg(F.sum("pos").alias("_sp"), F.sum("neg").alias("_sn"))
    slice_order = F.col("_slice").desc() if descending else F.col("_slice").asc()
    before = Window.partitionBy(*groups).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_slice",
                            F.coalesce(F.sum("_sp").over(before), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_sn").over(before), F.lit(0)).alias("_on"))
    w = Window.partitionBy(*groups, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (x.join(offsets, [*groups, "_slice"])
            .withColumn("cum_pos", F.sum("pos").over(w) + F.col("_op"))
            .withColumn("cum_neg", F.sum("neg").over(w) + F.col("_on"))
            .drop("_slice", "_op", "_on"))


def auroc(scored: DataFrame, groups: Sequence[str], bounded: bool = False) -> DataFrame:
    """(groups, n, n_pos, auc): P(positive scores above negative), ties half."""
    c = cumulative(score_counts(scored, groups), groups, bounded=bounded)
    below = F.col("cum_neg") - F.col("neg")
    agg = c.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("_n_neg"),
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos") * F.col("_n_neg")))
    return agg.select(*groups, F.col("n").cast("long"), F.col("n_pos").cast("long"), auc.alias("auc"))


def average_precision(scored: DataFrame, groups: Sequence[str], bounded: bool = False) -> DataFrame:
    """(groups, n, n_pos, ap): sum over descending thresholds of recall gain times precision."""
    c = cumulative(score_counts(scored, groups), groups, descending=True, bounded=bounded)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = c.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("n_pos"),
        F.sum(F.col("pos") * prec).alias("_s"))
    ap = F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos"))
    return agg.select(*groups, F.col("n").cast("long"), F.col("n_pos").cast("long"), ap.alias("ap"))


def curve_points(scored: DataFrame, groups: Sequence[str], bounded: bool = False) -> DataFrame:
    """One row per group and distinct score with tp, fp, tpr, fpr, precision, recall, baseline."""
    c = cumulative(score_counts(scored, groups), groups, descending=True, bounded=bounded)
    tot = Window.partitionBy(*groups)
    c = c.withColumn("_P", F.sum("pos").over(tot)).withColumn("_N", F.sum("neg").over(tot)) if bounded else \
        c.join(c.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")), list(groups))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return c.select(*groups, F.col("score").alias("threshold"), tp.cast("long").alias("tp"),
                    fp.cast("long").alias("fp"), F.try_divide(tp, F.col("_P")).alias("tpr"),
                    F.try_divide(fp, F.col("_N")).alias("fpr"), (tp / (tp + fp)).alias("precision"),
                    F.try_divide(tp, F.col("_P")).alias("recall"),
                    (F.col("_P") / (F.col("_P") + F.col("_N"))).alias("baseline"))


def threshold_sweep(scored: DataFrame, groups: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """Precision and recall of score >= t for each threshold; 0 when undefined."""
    c = score_counts(scored, groups)
    x = c.select(*groups, "score", "pos", "neg",
                 F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    hit = F.col("score") >= F.col("threshold")
    agg = x.groupBy(*groups, "threshold").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("long").alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(*groups, "threshold", "tp", "fp", "fn",
                      F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0).alias("recall"))


def log_loss(scored: DataFrame, groups: Sequence[str], eps: float = 1e-15) -> DataFrame:
    """(groups, n, log_loss): mean cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    loss = -(y * F.ln(p) + (F.lit(1) - y) * F.ln(F.lit(1) - p))
    return (scored.filter(F.col("score").isNotNull() & y.isNotNull())
            .groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss")))


def confusion_matrix(scored: DataFrame, groups: Sequence[str], cut: float = 0.5) -> DataFrame:
    """Counts per (label, pred) with all four cells present, and row-normalised shares."""
    pred = F.when(F.col("score") >= cut, 1).otherwise(0)
    counts = (scored.filter(F.col("score").isNotNull())
              .groupBy(*groups, F.col("label").cast("int").alias("label"), pred.alias("pred"))
              .agg(F.count(F.lit(1)).alias("n")))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("pred")) for a in (0, 1) for b in (0, 1)])
    frame = scored.select(*groups).distinct().select(*groups, F.explode(cells).alias("_c")).select(
        *groups, "_c.label", "_c.pred")
    full = frame.join(counts, [*groups, "label", "pred"], "left").fillna(0, ["n"])
    row_total = F.sum("n").over(Window.partitionBy(*groups, "label"))
    return full.select(*groups, "label", "pred", F.col("n").cast("long"),
                       F.when(row_total > 0, F.col("n") / row_total).alias("share"))


def bootstrap_draws(spark: SparkSession, ranked: DataFrame, groups: Sequence[str], sizes: dict,
                    resamples: int, size: int, seed: int) -> DataFrame:
    """Resampled rows: ``resamples`` x ``size`` draws with replacement per group.

    ``ranked`` has a dense 0-based ``rank`` per group; ``sizes`` maps each
    group value (a tuple) to its row count, known because it comes from a
    count over the data.  Draw j of resample b picks rank hash(seed, group,
    b, j) mod n, so runs repeat exactly for a seed.
    """
    draws = None
    for key, n in sizes.items():
        base = spark.range(resamples * size).select(
            *[F.lit(v).alias(g) for g, v in zip(groups, key)],
            (F.col("id") / size).cast("long").alias("resample"), F.col("id").alias("draw"))
        h = F.xxhash64(F.lit(int(seed)), *[F.col(g) for g in groups], F.col("draw"))
        base = base.withColumn("rank", F.pmod(h, F.lit(int(n))))
        draws = base if draws is None else draws.unionByName(base)
    return draws.join(ranked, [*groups, "rank"])


def roc_on_grid(points: DataFrame, groups: Sequence[str], n_points: int = 101) -> DataFrame:
    """TPR of each group's ROC curve at evenly spaced FPR values, by linear interpolation.

    ``points`` holds (groups, fpr, tpr); the curve starts at (0, 0).  At a
    vertical step the left end takes the highest TPR, the right end the lowest.
    """
    start = points.select(*groups).distinct().select(*groups, F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    pts = (points.select(*groups, "fpr", "tpr").unionByName(start)
           .groupBy(*groups, "fpr").agg(F.max("tpr").alias("hi"), F.min("tpr").alias("lo")))
    grid_x = F.array(*[F.lit(k / (n_points - 1)) for k in range(n_points)])
    gx = pts.select(*groups).distinct().select(*groups, F.explode(grid_x).alias("x"))
    rows = (pts.select(*groups, F.col("fpr").alias("x"), "hi", "lo", F.lit(0).alias("_k"))
            .unionByName(gx.select(*groups, "x", F.lit(None).cast("double").alias("hi"),
                                   F.lit(None).cast("double").alias("lo"), F.lit(1).alias("_k"))))
    left = Window.partitionBy(*groups).orderBy("x", "_k").rowsBetween(Window.unboundedPreceding, 0)
    right = Window.partitionBy(*groups).orderBy("x", "_k").rowsBetween(1, Window.unboundedFollowing)
    pt_x = F.when(F.col("_k") == 0, F.col("x"))
    r = (rows.withColumn("lx", F.last(pt_x, True).over(left)).withColumn("ly", F.last("hi", True).over(left))
         .withColumn("rx", F.first(F.when(F.col("_k") == 0, F.col("x")), True).over(right))
         .withColumn("ry", F.first("lo", True).over(right))
         .filter(F.col("_k") == 1))
    interp = F.when(F.col("rx").isNull() | (F.col("rx") == F.col("lx")), F.col("ly")).otherwise(
        F.col("ly") + (F.col("ry") - F.col("ly")) * (F.col("x") - F.col("lx")) / (F.col("rx") - F.col("lx")))
    return r.select(*groups, F.col("x").alias("fpr"), interp.alias("tpr"))
