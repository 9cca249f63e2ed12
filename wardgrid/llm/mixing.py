"""Mixing sources to target weights along a curriculum.

Each source gets a share of all words.  Over the course of training its weight
follows a schedule; the integral of the schedule is the source's demand for
words up to a moment, and its inverse gives every document the moment at which
training reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .native_text import blank_separated
from .storage import free_name, quoted, staged, with_row

ROWS_PER_BUCKET = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """(source, source_size, target, ramp) from one row of words per source.

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  None gets over ``max_repeats`` times its size; the
    excess goes to the others by weight.  Filling sources in the order of the
    level at which they are full settles that in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), rank + 1).cast("double"))
    cap = (F.col("source_size") * max_repeats).cast("double")
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    # The first source that its cap does not fill sets the level of all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("place"), F.col("level")))).over(everything)["level"]
    return (weighted.withColumn("cap", cap).withColumn("level", level).withColumn("place", F.row_number().over(filled))
            .withColumn("open", open_level)
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("open") * F.col("weight")), "cap").alias("target"),
                    # Heavier sources gain weight over time, lighter ones lose it.
                    ((F.col("weight") - sum(weights) / len(weights)) / max(weights)).alias("ramp")))


def moment(reached: Column, ramp: Column) -> Column:
    """When a source whose weight is 1 + ramp * (2t - 1) has given the part ``reached`` of its demand."""
    root = F.sqrt(F.greatest(F.lit(0.0), (1 - ramp) * (1 - ramp) + 4 * ramp * reached))
    return F.when(F.abs(ramp) < 1e-9, reached).otherwise((root - (1 - ramp)) / (2 * ramp) + 0.0)


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0,
        key: str = "doc_id", order: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    Within a source, documents stand in the order of a hash of ``order``.  The
    source is read over and over in that order until its target is reached; the
    last document may be cut short.  ``positions`` holds the moment in [0, 1]
    of each reading.  Empty documents are taken for 0 words and have none.
    Rows with equal order, key and size are interchangeable, so reruns agree.
    """
    sized = staged(docs.select(quoted(key).alias("key"), quoted(order).alias("order"), quoted(source).alias("source"), blank_separated(quoted(text)).alias("size")), "sizes")
    # A source may hold most rows: its running sum is made of buckets of bounded
    # length, first over the buckets' sums and then within each bucket.
    buckets = max(1, sized.count() // ROWS_PER_BUCKET)
    place = F.xxhash64("order", "size")
    sized = sized.withColumn("place", place).withColumn("bucket", F.pmod(F.shiftright("place", 20), F.lit(buckets)))
    by_bucket = staged(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "bucket-sizes")
    totals = by_bucket.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = staged(source_targets(totals, weights, max_repeats), "targets")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bucket.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    starts = (starts.withColumnsRenamed({"source": "of", "bucket": "in"})
              .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "order", "size", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))))
    first = F.col("start") + F.col("offset")
    readings = F.transform(F.sequence(F.lit(0), F.lit(int(max_repeats))), lambda k: first + k * F.col("source_size"))
    part = lambda start: F.least(F.greatest(F.round("target") - start, F.lit(0.0)), F.col("size")).cast("long")
    return placed.select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.aggregate(readings, F.lit(0).cast("long"), lambda n, start: n + part(start)).alias("taken"),
        F.transform(F.filter(readings, lambda start: part(start) > 0),
                    lambda start: moment(start / F.col("target"), F.col("ramp"))).alias("positions"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """The mix of all documents, sorted by the moment training first reaches each; those never reached come last."""
    return mix(docs).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def in_training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, sorted by the moment training first reaches them.

    The columns of ``docs`` come first, then ``taken`` and ``positions``; names
    that ``docs`` already has get underscores.  Repeated and null ids are mixed
    like any other.
    """
    row = free_name(docs, "row_number")
    numbered = with_row(docs, row)
    taken, positions = free_name(docs, "taken"), free_name(docs, "positions")
    plan = (mix(numbered, key=row).where("taken > 0")
            .select(quoted(row).alias(row), F.col("taken").alias(taken), F.col("positions").alias(positions)))
    return (numbered.join(plan, row).orderBy(quoted(positions)[0], "doc_id", quoted(row))
            .select(*[quoted(c) for c in (*docs.columns, taken, positions)]))
