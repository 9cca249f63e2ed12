"""Profiling and exploratory reports over both sources.

Every report reads the source tables (or stages Spark derives from them) and
returns a small DataFrame; the heavy lifting is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardgrid.functions.bins import band_order, equal_width_bin, right_closed_band
from wardgrid.functions.parse import age_from_text
from wardgrid.functions.time import days_between
from wardgrid.operators import profile
from wardgrid.plans.offsets import OffsetSource
from wardgrid.plans.timestamped import INTERVENTIONS, VITALS, TimestampedSource
from wardgrid.sources.tables import OFFSET_TABLES, TIMESTAMPED_TABLES, read_table

AGE_EDGES = (0, 30, 50, 65, 80, 100)
AGE_LABELS = ("18-30", "31-50", "51-65", "66-80", "81+")
INVASIVE = ("InvasiveVent", "Tracheostomy")
NONINVASIVE = ("SupplementalOxygen", "NonInvasiveVent", "HFNC")
TIMESTAMPED_OUTCOMES = ("hospital_expire_flag", "death_in_icu", "invasive_vent", "noninvasive_vent", "ventilation")
OFFSET_OUTCOMES = ("hospital_expire_flag", "death_in_icu")
# Intended grain of each source table.
GRAINS = (
    ("icustay_detail", ("stay_id",)),
    ("admissions", ("hadm_id",)),
    ("chartevents", ("stay_id", "charttime", "itemid")),
    ("chartevents", None),
    ("labevents", ("labevent_id",)),
    ("labevents", ("specimen_id", "itemid")),
    ("inputevents", ("stay_id", "orderid", "starttime")),
    ("ventilation", None),
    ("patient", ("patientunitstayid",)),
    ("lab", ("patientunitstayid", "labname", "labresultoffset", "labresultrevisedoffset")),
    ("nursecharting", ("patientunitstayid", "nursingchartoffset", "nursingchartcelltypevalname")),
    ("medication", ("medicationid",)),
)
NUMERIC_COLUMNS = (
    ("icustay_detail", ("admission_age", "los_icu", "los_hospital")),
    ("patient", ("admissionheight", "admissionweight", "unitdischargeoffset")),
)
CATEGORICAL_COLUMNS = (
    ("icustay_detail", ("gender", "race")),
    ("admissions", ("admission_type", "insurance", "discharge_location", "marital_status")),
    ("patient", ("gender", "ethnicity", "hospitaldischargestatus", "unittype")),
)
TOP_K_COLUMNS = (("medication", "drugname"), ("microbiologyevents", "spec_type_desc"))
HISTOGRAM_CAP = 30.0
HISTOGRAM_BINS = 20


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stay_summary_timestamped(spark: SparkSession, root: str) -> DataFrame:
    """Every ICU stay, unfiltered, with death in hospital and ICU and support flags."""
    icu = read_table(spark, root, "icustay_detail")
    adm = read_table(spark, root, "admissions").select("hadm_id", "deathtime")
    died = (icu.select("stay_id", "hadm_id", "icu_intime", "icu_outtime").join(adm, "hadm_id")
            .filter(F.col("deathtime").between(F.col("icu_intime"), F.col("icu_outtime")))
            .select("stay_id").distinct().withColumn("death_in_icu", F.lit(1)))
    vent = read_table(spark, root, "ventilation").groupBy("stay_id").agg(
        F.max(F.col("ventilation_status").isin(list(INVASIVE)).cast("int")).alias("invasive_vent"),
        F.max(F.col("ventilation_status").isin(list(NONINVASIVE)).cast("int")).alias("noninvasive_vent"),
        F.lit(1).alias("ventilation"))
    out = icu.join(died, "stay_id", "left").join(vent, "stay_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)

    return out.select("subject_id", "hadm_id", "stay_id", "gender", "admission_age", "race", "los_icu",
                      "los_hospital", "icu_intime", "icu_outtime", "hospstay_seq", "icustay_seq",
                      "hospital_expire_flag", z("death_in_icu"), z("invasive_vent"), z("noninvasive_vent"),
                      z("ventilation"))


def missingness(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, NULL count and percent per column of the twelve source tables."""
    return _union([profile.null_counts(read_table(spark, root, t), t) for t in TIMESTAMPED_TABLES + OFFSET_TABLES])


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct keys of each table's intended grain."""
    parts = []
    for table, keys in GRAINS:
        df = read_table(spark, root, table)
        parts.append(profile.grain(df, table, keys or df.columns))
    return _union(parts)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact interpolated quartiles, max, percent missing."""
    parts = []
    for table, cols in NUMERIC_COLUMNS:
        df = read_table(spark, root, table)
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).cast("double").alias("v")) for c in cols])).alias("r"))
        long = long.select(F.lit(table).alias("table_name"), "r.column_name", "r.v")
        parts.append(long)
    long = _union(parts)
    keys = ["table_name", "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"), (100.0 * F.sum(F.col("v").isNull().cast("long")) / F.count(F.lit(1))).alias(
            "pct_missing"))
    q = profile.exact_quantiles(long, keys, "v", (0.25, 0.5, 0.75))
    qw = q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == x, F.col("quantile"))).alias(name)
                               for x, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return basic.join(qw, keys, "left").select(*keys, F.col("n").cast("long"), "mean", "std", "min", "q25", "q50",
                                               "q75", "max", "pct_missing")


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and missing counts and the three most frequent values per column."""
    parts = []
    for table, cols in CATEGORICAL_COLUMNS:
        df = read_table(spark, root, table)
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                             for c in cols])).alias("r"))
        parts.append(long.select(F.lit(table).alias("table_name"), "r.column_name", "r.v"))
    long = _union(parts)
    keys = ["table_name", "column_name"]
    counts = long.groupBy(*keys).agg(F.count_distinct("v").alias("n_distinct"),
                                     F.sum(F.col("v").isNull().cast("long")).alias("n_missing"))
    top = profile.top_values(long, keys, "v", 3).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "v", "n"))).alias("_t"))
    out = counts.join(top, keys, "left")
    return out.select(*keys, F.col("n_distinct").cast("long"), F.col("n_missing").cast("long"),
                      F.coalesce(F.transform("_t", lambda s: s["v"]), F.array().cast("array<string>")).alias(
                          "top_values"),
                      F.coalesce(F.transform("_t", lambda s: s["n"]), F.array().cast("array<long>")).alias(
                          "top_counts"))


def group_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many ICU stays each patient has, and the share with more than one."""
    per = read_table(spark, root, "icustay_detail").groupBy("subject_id").agg(F.count(F.lit(1)).alias("k"))
    dist = per.groupBy("k").agg(F.count(F.lit(1)).alias("n_subjects"))
    allw = Window.partitionBy()
    total = F.sum("n_subjects").over(allw)
    multi = F.sum(F.when(F.col("k") > 1, F.col("n_subjects")).otherwise(0)).over(allw)
    return dist.select(F.col("k").cast("long").alias("stays_per_subject"), F.col("n_subjects").cast("long"),
                       (F.col("n_subjects") / total).alias("share"), (multi / total).alias("share_multi"))


def outcome_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of stays with each outcome, per source; NULL flags stay in the denominator."""
    parts = []
    for source, df, flags in (("timestamped", stay_summary_timestamped(spark, root), TIMESTAMPED_OUTCOMES),
                              ("offset", OffsetSource(spark, root).stay_summary, OFFSET_OUTCOMES)):
        long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("outcome"), F.col(f).cast("int").alias("v"))
                                             for f in flags])).alias("r")).select("r.outcome", "r.v")
        agg = long.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_stays"),
                                          F.sum((F.col("v") == 1).cast("long")).alias("n_positive"),
                                          F.sum(F.col("v").isNull().cast("long")).alias("n_null"))
        parts.append(agg.select(F.lit(source).alias("source"), "outcome", F.col("n_stays").cast("long"),
                                F.coalesce(F.col("n_positive"), F.lit(0)).cast("long").alias("n_positive"),
                                F.col("n_null").cast("long"),
                                F.round(100.0 * F.coalesce(F.col("n_positive"), F.lit(0)) / F.col("n_stays"), 2)
                                .alias("pct")))
    return _union(parts)


def rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Hospital mortality rate and size by admission year, type and insurance."""
    adm = read_table(spark, root, "admissions")
    long = adm.select(F.col("hospital_expire_flag").alias("y"), F.explode(F.array(
        F.struct(F.lit("admit_year").alias("grouping"), F.year("admittime").cast("string").alias("group_value")),
        F.struct(F.lit("admission_type").alias("grouping"), F.col("admission_type").alias("group_value")),
        F.struct(F.lit("insurance").alias("grouping"), F.col("insurance").alias("group_value")))).alias("r"))
    long = long.select("r.grouping", "r.group_value", "y").filter(F.col("group_value").isNotNull())
    return long.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.round(100.0 * F.avg("y"), 2).alias("rate_pct"))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of ICU LOS in days, capped at 30, last bin closed."""
    los = read_table(spark, root, "icustay_detail").select(
        F.when(F.col("los_icu").isNotNull(), F.least("los_icu", F.lit(HISTOGRAM_CAP))).alias("v"))
    width = HISTOGRAM_CAP / HISTOGRAM_BINS
    counted = los.filter(F.col("v").isNotNull() & (F.col("v") >= 0))
    counts = counted.groupBy(equal_width_bin(F.col("v"), 0.0, HISTOGRAM_CAP, HISTOGRAM_BINS).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    bins = spark.range(HISTOGRAM_BINS).select(F.col("id").cast("int").alias("bin"))
    full = bins.join(counts, "bin", "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy())
    return full.select("bin", (F.col("bin") * width).alias("bin_low"), ((F.col("bin") + 1) * width).alias("bin_high"),
                       F.col("n").cast("long"), F.try_divide(F.col("n"), total * width).alias("density"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of stay outcome flags."""
    s = stay_summary_timestamped(spark, root)
    flags = TIMESTAMPED_OUTCOMES
    aggs = []
    for a in flags:
        for b in flags:
            cov = F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double"))
            sd = F.stddev_pop(F.col(a).cast("double")) * F.stddev_pop(F.col(b).cast("double"))
            aggs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                 F.when(sd > 0, F.least(F.greatest(cov / sd, F.lit(-1.0)), F.lit(1.0))).alias("corr")))
    one = s.agg(F.array(*aggs).alias("pairs"))
    return one.select(F.explode("pairs").alias("p")).select("p.*")


def flag_burden(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the number of adverse outcomes (death, invasive, non-invasive support) per stay."""
    s = stay_summary_timestamped(spark, root)
    n = (F.coalesce(F.col("hospital_expire_flag"), F.lit(0)) + F.col("invasive_vent") + F.col("noninvasive_vent"))
    counts = s.groupBy(n.cast("int").alias("n_flags")).agg(F.count(F.lit(1)).alias("n_stays"))
    frame = spark.range(4).select(F.col("id").cast("int").alias("n_flags"))
    full = frame.join(counts, "n_flags", "left").fillna(0, ["n_stays"])
    total = F.sum("n_stays").over(Window.partitionBy())
    return full.select("n_flags", F.col("n_stays").cast("long"),
                       F.round(F.try_divide(100.0 * F.col("n_stays"), total), 2).alias("pct"))


def source_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Stays, mortality, age, sex and LOS of the two sources side by side."""
    ts = stay_summary_timestamped(spark, root).select(
        F.lit("timestamped").alias("source"), F.col("hospital_expire_flag").cast("double").alias("mort"),
        F.col("admission_age").alias("age"), (F.col("gender") == "M").alias("male"),
        (F.col("los_icu") * 24.0).alias("los_hours"))
    off = OffsetSource(spark, root).stay_summary.select(
        F.lit("offset").alias("source"), F.col("hospital_expire_flag").cast("double").alias("mort"),
        age_from_text("age").alias("age"), (F.col("gender") == "Male").alias("male"),
        F.col("icu_los_hours").alias("los_hours"))
    both = ts.unionByName(off)
    return both.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("n_stays"), (100.0 * F.avg("mort")).alias("mort_pct"),
        F.avg("age").alias("mean_age"),
        (100.0 * F.sum(F.coalesce(F.col("male"), F.lit(False)).cast("long")) / F.count(F.lit(1))).alias("male_pct"),
        F.avg("los_hours").alias("mean_los_hours"))


def intervention_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Percent of grid hours with each intervention and percent of stays ever treated."""
    inv = TimestampedSource(spark, root).intervention_matrix
    long = inv.select("stay_id", F.explode(F.array(*[F.struct(F.lit(f).alias("intervention"), F.col(f).alias("v"))
                                                     for f in INTERVENTIONS])).alias("r"))
    per_stay = long.groupBy("r.intervention", "stay_id").agg(
        F.count(F.lit(1)).alias("h"), F.sum("r.v").alias("on"), F.max("r.v").alias("ever"))
    return per_stay.groupBy("intervention").agg(
        (100.0 * F.sum("on") / F.sum("h")).alias("pct_hours"),
        (100.0 * F.sum("ever") / F.count(F.lit(1))).alias("pct_stays"))


def variable_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per vital: stays with any value, hours measured and statistics of hourly means."""
    m = TimestampedSource(spark, root).masked_vital_grid
    long = m.select("stay_id", F.explode(F.array(*[F.struct(F.lit(v).alias("variable"),
                                                            F.col(f"{v}_mean").alias("x")) for v in VITALS])).alias("r"))
    long = long.select("stay_id", "r.variable", "r.x")
    per_stay = long.groupBy("variable", "stay_id").agg(F.count("x").alias("k"), F.count(F.lit(1)).alias("h"),
                                                        F.sum("x").alias("sx"), F.min("x").alias("mn"),
                                                        F.max("x").alias("mx"))
    cover = per_stay.groupBy("variable").agg(
        (100.0 * F.sum((F.col("k") > 0).cast("long")) / F.count(F.lit(1))).alias("pct_available"),
        (100.0 * F.sum("k") / F.sum("h")).alias("pct_measured"),
        F.min("mn").alias("min"), F.max("mx").alias("max"))
    stats = long.groupBy("variable").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    return cover.join(stats, "variable").select("variable", "pct_available", "pct_measured", "mean", "std", "min",
                                                "max")


def top_k_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent drug names and specimen types with counts and shares."""
    parts = []
    for table, col in TOP_K_COLUMNS:
        df = read_table(spark, root, table).select(F.lit(col).alias("column_name"), F.col(col).alias("value"))
        parts.append(df)
    long = _union(parts)
    top = profile.top_values(long, ["column_name"], "value", k)
    totals = long.groupBy("column_name").agg(F.count("value").alias("_t"))
    return top.join(totals, "column_name").select("column_name", F.col("rank").cast("int"), "value",
                                                  F.col("n").cast("long"), (F.col("n") / F.col("_t")).alias("share"))


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stays, deaths and death rate per right-closed age band."""
    icu = read_table(spark, root, "icustay_detail")
    age = F.col("admission_age")
    banded = icu.select(right_closed_band(age, AGE_EDGES, AGE_LABELS).alias("band"),
                        band_order(age, AGE_EDGES).alias("band_order"), "hospital_expire_flag")
    return (banded.filter(F.col("band").isNotNull())
            .groupBy("band", "band_order").agg(F.count(F.lit(1)).alias("n_stays"),
                                               F.sum("hospital_expire_flag").alias("deaths"))
            .select("band", F.col("band_order").cast("int"), F.col("n_stays").cast("long"),
                    F.col("deaths").cast("long"), (F.col("deaths") / F.col("n_stays")).alias("death_rate")))


def date_features(spark: SparkSession, root: str) -> DataFrame:
    """Admission year, fractional stay in days, and the span of all admission dates."""
    adm = read_table(spark, root, "admissions")
    # Passed as text: Python datetimes would take on the zone of this process.
    span = adm.agg(F.min("admittime").cast("string").alias("s"), F.max("dischtime").cast("string").alias("e")).first()
    return adm.select("hadm_id", F.year("admittime").alias("admit_year"),
                      days_between("admittime", "dischtime").alias("los_days"),
                      F.lit(span["s"]).cast("timestamp_ntz").alias("span_start"),
                      F.lit(span["e"]).cast("timestamp_ntz").alias("span_end"))


def approx_variable_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each vital's hourly means (rank error about 1 / accuracy)."""
    stats = TimestampedSource(spark, root).bucket_stats
    q = F.percentile_approx("mean", [0.25, 0.5, 0.75], accuracy)
    agg = stats.groupBy("variable").agg(F.count("mean").alias("n"), q.alias("_q"))
    return agg.select("variable", F.col("n").cast("long"), F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))
