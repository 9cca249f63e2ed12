"""Training-set operators: splits, folds, labels by onset, class weights,
resampling, sequences and fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.operators.forest import Forest
from wardgrid.operators.logistic import Logistic
from wardgrid.operators.ranking import exact_rank, seeded_hash
from wardgrid.session import checkpoint_dir

SPLIT_SHARES = (("train", 0.7), ("dev", 0.1))
SPLITS = ("train", "dev", "test")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before repeated use: a reliable checkpoint in the cluster's
    shared checkpoint folder when one is configured, else a cached copy."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()


def split_by_hash(ids: DataFrame, key: str, seed: int) -> DataFrame:
    """Exactly int(0.7 N) train, int(0.1 N) dev, the rest test, by seeded hash rank."""
    ranked = exact_rank(ids.select(key).distinct(), [], seeded_hash(seed, key), [key], total="_n")
    n = F.col("_n").cast("double")
    n_train = F.floor(F.lit(SPLIT_SHARES[0][1]) * n)
    n_dev = F.floor(F.lit(SPLIT_SHARES[1][1]) * n)
    split = (F.when(F.col("rank") < n_train, "train")
             .when(F.col("rank") < n_train + n_dev, "dev").otherwise("test"))
    return ranked.select(key, split.alias("split"))


def fold_ranks(rows: DataFrame, groups: Sequence[str], key: str, seed: int) -> DataFrame:
    """Hash rank ``fold_rank`` within each group; its remainder by k is the fold of k folds."""
    return exact_rank(rows.select(*groups, key), list(groups), seeded_hash(seed, key), [key], rank="fold_rank")


def assign_folds(rows: DataFrame, groups: Sequence[str], key: str, k: int, seed: int) -> DataFrame:
    """Fold = hash rank mod k within each group: sizes differ by at most one."""
    return fold_ranks(rows, groups, key, seed).select(*groups, key, (F.col("fold_rank") % k).cast("int").alias("fold"))


def onset_label(onsets: DataFrame, stays: DataFrame, key: str, thresh: int, gap: int) -> DataFrame:
    """Label by first onset bucket: none 0, at or after thresh + gap 1, earlier dropped.

    ``stays`` has (key, n_hours); stays need at least ``thresh`` grid rows.
    ``onsets`` has (key, onset_hour) for stays with an onset.
    """
    s = stays.filter(F.col("n_hours") >= thresh).join(onsets, key, "left")
    label = F.when(F.col("onset_hour").isNull(), 0).when(F.col("onset_hour") >= thresh + gap, 1)
    return (s.withColumn("label", label.cast("int")).filter(F.col("label").isNotNull())
            .select(F.lit(thresh).cast("int").alias("thresh"), key, "label", F.col("onset_hour").cast("long")))


def class_weights(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """weight = n / (n_classes * n_class) per group and label."""
    per = rows.groupBy(*groups, "label").agg(F.count(F.lit(1)).alias("n_class"))
    tot = per.groupBy(*groups).agg(F.sum("n_class").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per.join(tot, list(groups)).select(
        *groups, "label", F.col("n_class").cast("long"),
        (F.col("_n") / (F.col("_k") * F.col("n_class"))).alias("weight"))


def balanced_draws(spark: SparkSession, rows: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """n draws with replacement where each class is equally likely, uniform within class."""
    ranked = exact_rank(rows.select(key, "label"), ["label"], seeded_hash(seed, key), [key], total="n_class")
    classes = sorted((r["label"], r["n_class"]) for r in ranked.select("label", "n_class").distinct().collect())
    labels = F.array(*[F.lit(c) for c, _ in classes])
    sizes = F.array(*[F.lit(s) for _, s in classes])
    draws = spark.range(n).withColumnRenamed("id", "draw")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("class"), F.col("draw")), F.lit(len(classes))).cast("int")
    draws = draws.withColumn("_i", pick).withColumn("label", F.element_at(labels, F.col("_i") + 1))
    draws = draws.withColumn("rank", F.pmod(F.xxhash64(F.lit(seed), F.lit("row"), F.col("draw")),
                                            F.element_at(sizes, F.col("_i") + 1)))
    return draws.join(ranked.select("label", "rank", key), ["label", "rank"]).select("draw", key, "label")


def to_vector(features: str = "features") -> Column:
    return array_to_vector(F.col(features)).alias("features_vec")


def logistic(weight: str, n_rows: int, c: float = 1.0, l1_ratio: float = 0.0) -> Logistic:
    """Class-weighted logistic regression matching 0.5|w|^2 + C sum s_i loss_i.

    The loss is averaged over the weights; with balanced weights sum(s_i) = n,
    so the penalty is 1 / (C n).  Features are not standardised and the
    intercept is not penalised.
    """
    return Logistic(weight, 1.0 / (c * max(n_rows, 1)), l1_ratio)


def forest(weight: str, n_trees: int = 100, max_depth: int = 30, seed: int = 42, min_instances: int = 1,
           subsampling: float = 1.0, feature_subset: str = "sqrt") -> Forest:
    """Class-weighted random forest whose trees grow out to depth 30."""
    return Forest(weight, n_trees, max_depth, seed, min_instances, subsampling, feature_subset)


def run_concurrently(fn, items, workers: int = 8) -> list:
    """Run independent Spark jobs (e.g. model fits) from several driver threads.

    Spark's scheduler executes jobs submitted from different threads at the
    same time, so small fits share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]
