"""The whole hourly feature table of both sources: labs, bedside measures, vitals, cultures and treatments.

Both sources give the same variables under the same names, so a model trained
on one can score the other.  What a source does not record stays NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid import catalog
from wardgrid.functions.recode import contains_any, map_value
from wardgrid.functions.time import hour_bucket, minute_bucket
from wardgrid.operators import cleaning, grid, readings
from wardgrid.plans import bedside
from wardgrid.plans.offsets import CANONICAL_VITALS, STAY, OffsetSource
from wardgrid.plans.timestamped import BLOOD_COUNT_ITEMS, CHEMISTRY_ITEMS, INTERVENTIONS, TimestampedSource
from wardgrid.sources import sinks

LABS = (
    "so2", "po2", "pco2", "fio2", "ph", "baseexcess", "bicarbonate", "totalco2", "hematocrit", "hemoglobin", "chloride", "calcium",
    "potassium", "sodium", "lactate", "glucose", "wbc", "basophils", "eosinophils", "lymphocytes", "monocytes", "neutrophils",
    "atypical_lymphocytes", "bands", "immature_granulocytes", "metamyelocytes", "nrbc", "troponin_t", "ck_mb", "ntprobnp", "albumin",
    "total_protein", "aniongap", "bun", "calcium_chem", "creatinine", "fibrinogen", "inr", "pt", "ptt", "mch", "mchc", "mcv", "platelet",
    "rbc", "rdw", "alt", "alp", "ast", "amylase", "bilirubin_total", "bilirubin_direct", "bilirubin_indirect", "ck_cpk", "ggt", "ld_ldh",
    "crp", "creatinine_urine", "magnesium", "phosphate", "red_blood_cell_count_urine", "total_protein_urine",
    "white_blood_cell_count_urine", "ph_urine",
)
# Mapped chart and lab items that add to a lab variable.
EXTRA_LABS = {
    "Alanine aminotransferase": "alt", "Albumin": "albumin", "Alkaline phosphate": "alp", "Anion gap": "aniongap",
    "Asparate aminotransferase": "ast", "Bicarbonate": "bicarbonate", "Bilirubin": "bilirubin_total", "Bilirubin_direct": "bilirubin_direct",
    "Calcium ionized": "calcium", "Chloride": "chloride", "Creatinine": "creatinine", "Fibrinogen": "fibrinogen",
    "Hematocrit": "hematocrit", "Hemoglobin": "hemoglobin", "Oxygen saturation": "so2", "Partial pressure of carbon dioxide": "pco2",
    "Platelets": "platelet", "Potassium": "potassium", "Potassium serum": "potassium", "Prothrombin time INR": "inr",
    "Prothrombin time PT": "pt", "Sodium": "sodium", "White blood cell count": "wbc", "Lactic acid": "lactate", "pH": "ph",
    "Blood urea nitrogen": "bun", "Creatinine urine": "creatinine_urine", "Magnesium": "magnesium", "Phosphate": "phosphate",
    "Phosphorous": "phosphate", "Red blood cell count urine": "red_blood_cell_count_urine", "Total Protein Urine": "total_protein_urine",
    "White blood cell count urine": "white_blood_cell_count_urine", "pH urine": "ph_urine",
}
# Lab names of the offset source.  Results of the first group are valid up to 9999, bands up to 100.
OFFSET_LABS = {
    "albumin": "albumin", "total bilirubin": "bilirubin_total", "BUN": "bun", "calcium": "calcium_chem", "chloride": "chloride",
    "creatinine": "creatinine", "bedside glucose": "glucose", "glucose": "glucose", "bicarbonate": "bicarbonate", "Total CO2": "totalco2",
    "Hct": "hematocrit", "Hgb": "hemoglobin", "PT - INR": "inr", "PTT": "ptt", "lactate": "lactate", "platelets x 1000": "platelet",
    "potassium": "potassium", "sodium": "sodium", "WBC x 1000": "wbc",
}
OFFSET_LABS_UNLIMITED = {
    "-basos": "basophils", "-eos": "eosinophils", "-lymphs": "lymphocytes", "-monos": "monocytes", "-polys": "neutrophils",
    "ALT (SGPT)": "alt", "AST (SGOT)": "ast", "alkaline phos.": "alp", "troponin - T": "troponin_t", "CPK-MB": "ck_mb",
    "total protein": "total_protein", "fibrinogen": "fibrinogen", "PT": "pt", "MCH": "mch", "MCHC": "mchc", "MCV": "mcv", "RBC": "rbc",
    "RDW": "rdw", "amylase": "amylase", "CPK": "ck_cpk", "CRP": "crp", "urinary creatinine": "creatinine_urine", "magnesium": "magnesium",
    "phosphate": "phosphate", "WBC's in urine": "white_blood_cell_count_urine",
}
OFFSET_BANDS = "-bands"
OFFSET_GASES = {"fio2": "fio2", "pao2": "po2", "paco2": "pco2", "ph": "ph", "aniongap": "aniongap", "baseexcess": "baseexcess"}
# Names under which the offset source's bounds list a variable, where they differ.
OFFSET_BOUND_NAMES = {
    "pao2": "po2", "paco2": "pco2", "pH": "ph", "TotalCO2": "totalco2", "basos": "basophils", "cpk_mb": "ck_mb", "BUN": "bun",
    "calcium": "calcium_chem", "INR": "inr", "platelets": "platelet", "bilirubin": "bilirubin_total", "cpk": "ck_cpk",
    "urine_creat": "creatinine_urine", "wbc_urine": "white_blood_cell_count_urine", "pH urine": "ph_urine", "urineoutput": "uo",
}

BEDSIDE = ("gcs", "weight", "uo", "central_venous_pressure", "tidal_volume_observed", "peep", "peep_set", "peak_inspiratory_pressure",
           "plateau_pressure")
# Mapped chart and lab items of the bedside measures.
EXTRA_BEDSIDE = {
    "Central Venous Pressure": "central_venous_pressure", "Tidal Volume Observed": "tidal_volume_observed",
    "Positive end-expiratory pressure": "peep", "Positive end-expiratory pressure Set": "peep_set",
    "Peak inspiratory pressure": "peak_inspiratory_pressure", "Plateau Pressure": "plateau_pressure",
}
CHARTED_OUTPUTS = {"uo": "output (ml)|urine", "weight": "bodyweight"}
FLAGS = ("antibiotic", "crrt", *INTERVENTIONS)
# The variables of each part of an hour; those of the first three are measured.
PARTS = {"vitals": CANONICAL_VITALS, "labs": LABS, "bedside": BEDSIDE,
         "cultures": (*bedside.CULTURE_FIELDS, *catalog.CULTURE_SITE_COLUMNS), "treatments": FLAGS}
MEASURED_PARTS = ("vitals", "labs", "bedside")
VARIABLES = tuple(name for names in PARTS.values() for name in names)
MEASURED = tuple(name for part in MEASURED_PARTS for name in PARTS[part])


class VariableSetError(RuntimeError):
    """The two sources of a feature table do not hold the same variables."""


def _bounds(limits: Mapping[str, float], names: Mapping[str, str]) -> dict[str, float]:
    return {names.get(name, name.lower().replace(" ", "_")): float(limit) for name, limit in limits.items()}


TIMESTAMPED_BOUNDS = tuple(_bounds(b, EXTRA_BEDSIDE) for b in (catalog.OUTLIER_LOW_TIMESTAMPED, catalog.OUTLIER_HIGH_TIMESTAMPED))
OFFSET_BOUNDS = tuple(_bounds(b, OFFSET_BOUND_NAMES) for b in (catalog.OUTLIER_LOW_OFFSETS, catalog.OUTLIER_HIGH_OFFSETS))


def hourly_means(values: DataFrame, key: str, bounds: tuple[Mapping[str, float], Mapping[str, float]] | None) -> DataFrame:
    """(key, hours_in, variable, mean) of the non-NULL values, without means strictly outside their bounds."""
    means = values.where("value is not null").groupBy(key, "hours_in", "variable").agg(F.avg("value").alias("mean"))
    if bounds is None:
        return means
    low, high = (map_value("variable", limits) for limits in bounds)
    return means.where(F.coalesce(F.col("mean") >= low, F.lit(True)) & F.coalesce(F.col("mean") <= high, F.lit(True)))


def by_stay(hours: DataFrame, key: str = "stay_id") -> DataFrame:
    """The hours of a stay side by side and in order; cheap as long as an hour is one row."""
    return hours.repartition(key).sortWithinPartitions(key, "hours_in")


def means_by_hour(means: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    """(key, hours_in, means) with one row for every grid hour: its means by variable, NULL if it has none."""
    packed = means.groupBy(key, "hours_in").agg(F.map_from_entries(F.collect_list(F.struct("variable", "mean"))).alias("means"))
    return grid.align_to_grid(hours.select(key, "hours_in"), packed, [key, "hours_in"])


def every_lab(lab_hours: DataFrame, key: str) -> DataFrame:
    """(key, hours_in, variable, mean, mask) with a row for every hour and lab variable of ``means_by_hour``."""
    rows = lab_hours.select(key, "hours_in", "means", F.explode(F.array(*map(F.lit, LABS))).alias("variable"))
    mean = F.try_element_at("means", F.col("variable"))
    return rows.select(key, "hours_in", "variable", mean.alias("mean"), mean.isNotNull().cast("int").alias("mask"))


def timestamped_lab_values(src: TimestampedSource) -> DataFrame:
    """(stay_id, hours_in, variable, value): every lab value of the cohort stays."""
    keys = ["stay_id", "charttime"]
    chemistry = src.chemistry_per_specimen.withColumnRenamed("calcium", "calcium_chem")
    analytes = ["calcium_chem" if name == "calcium" else name for name in CHEMISTRY_ITEMS if name != "globulin"]
    parts = [
        chemistry.select(*keys, *analytes).unpivot(keys, analytes, "variable", "value"),
        src.vitals_per_charttime.select(*keys, F.lit("glucose").alias("variable"), F.col("glucose").alias("value")),
        src.blood_count_per_specimen.where(F.col("variable").isin(list(BLOOD_COUNT_ITEMS))).select(*keys, "variable", "value"),
        bedside.specimen_values(src).select(*keys, "variable", "value"),
        src.extra_values(tuple(EXTRA_LABS)).select(*keys, map_value("variable", EXTRA_LABS).alias("variable"), F.col("value_num").alias("value")),
    ]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    return values.join(src.stay_window.select("stay_id", "icu_intime"), "stay_id").select(
        "stay_id", hour_bucket("icu_intime", "charttime", src.cfg.width_hours).alias("hours_in"), "variable", "value")


def timestamped_lab_hours(src: TimestampedSource) -> DataFrame:
    """The lab means of each hour, for a source with its own options and saved stages."""
    means = hourly_means(timestamped_lab_values(src), "stay_id", None if src.cfg.no_removal else TIMESTAMPED_BOUNDS)
    return means_by_hour(means, src.time_grid, "stay_id")


def lab_grid_full(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every timestamped cohort stay with the mean of each of 64 lab variables and an observed-or-not mask."""
    return every_lab(timestamped_lab_hours(TimestampedSource(spark, root)), "stay_id")


def offset_lab_values(src: OffsetSource) -> DataFrame:
    """(patientunitstayid, hours_in, variable, value): one value for each variable and result offset."""
    names = OFFSET_LABS | OFFSET_LABS_UNLIMITED | {OFFSET_BANDS: "bands"}
    result, name = F.col("labresult"), F.col("labname")
    most = F.when(name.isin(list(OFFSET_LABS)), 9999).when(name == OFFSET_BANDS, 100)
    labs = (src.clean_labs(list(names), (result > 0) & F.coalesce(result <= most, F.lit(True))).where("labresultoffset >= 0")
            .groupBy(STAY, F.col("labresultoffset").alias("chartoffset"), map_value("labname", names).alias("variable"))
            .agg(F.max("labresult").alias("value")))
    gases = src.blood_gases.select(STAY, "chartoffset", *[F.col(c).alias(v) for c, v in OFFSET_GASES.items()])
    values = labs.unionByName(gases.unpivot([STAY, "chartoffset"], list(OFFSET_GASES.values()), "variable", "value"))
    return values.select(STAY, minute_bucket("chartoffset", src.cfg.width_hours).alias("hours_in"), "variable", "value")


def offset_lab_hours(src: OffsetSource) -> DataFrame:
    """The lab means of each hour, for a source with its own options and saved stages."""
    means = hourly_means(offset_lab_values(src), STAY, None if src.cfg.no_removal else OFFSET_BOUNDS)
    return means_by_hour(means, src.time_grid, STAY)


def lab_grid_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every offset-source cohort stay with the mean of each lab variable, named as in the timestamped source."""
    return every_lab(offset_lab_hours(OffsetSource(spark, root)), STAY)


def _bedside_wide(values: DataFrame, hours: DataFrame, key: str, bounds) -> DataFrame:
    wide = grid.bucket_pivot(hourly_means(values, key, bounds), [key, "hours_in"], "variable", BEDSIDE, ("mean",))
    rows = grid.align_to_grid(hours.select(key, "hours_in"), wide, [key, "hours_in"])
    columns = [c for v in BEDSIDE for c in (F.col(f"{v}_mean"), F.col(f"{v}_mean").isNotNull().cast("int").alias(f"{v}_mask"))]
    return rows.select(F.col(key).alias("stay_id"), "hours_in", *columns)


def timestamped_bedside(src: TimestampedSource) -> DataFrame:
    """Hourly bedside measures of the timestamped source; weight and urine output are not recorded there."""
    charted = src.extra_values(tuple(EXTRA_BEDSIDE)).join(src.stay_window.select("stay_id", "icu_intime"), "stay_id").select(
        "stay_id", hour_bucket("icu_intime", "charttime", src.cfg.width_hours).alias("hours_in"),
        map_value("variable", EXTRA_BEDSIDE).alias("variable"), F.col("value_num").alias("value"))
    coma = bedside.timestamped_coma_scores(src).select("stay_id", "hours_in", F.lit("gcs").alias("variable"), F.col("score").alias("value"))
    return _bedside_wide(charted.unionByName(coma), src.time_grid, "stay_id", None if src.cfg.no_removal else TIMESTAMPED_BOUNDS)


def offset_bedside(src: OffsetSource) -> DataFrame:
    """Hourly bedside measures of the offset source: coma score, weight, urine output and end-expiratory pressure."""
    kinds = F.array_compact(F.array(*[F.when(contains_any("cellpath", [text]), F.lit(v)) for v, text in CHARTED_OUTPUTS.items()]))
    charted = (src.t("intakeoutput").where("intakeoutputoffset >= 0").join(src.cohort.select(STAY), STAY, "left_semi")
               .select(STAY, minute_bucket("intakeoutputoffset", src.cfg.width_hours).alias("hours_in"), F.explode(kinds).alias("variable"),
                       F.col("cellvaluenumeric").cast("double").alias("value")))
    peep = src.blood_gases.select(STAY, minute_bucket("chartoffset", src.cfg.width_hours).alias("hours_in"), F.lit("peep").alias("variable"),
                                  F.col("peep").alias("value"))
    coma = bedside.offset_coma_scores(src).select(F.col("stay_id").alias(STAY), "hours_in", F.lit("gcs").alias("variable"),
                                                  F.col("score").alias("value"))
    return _bedside_wide(charted.unionByName(peep).unionByName(coma), src.time_grid, STAY, None if src.cfg.no_removal else OFFSET_BOUNDS)


def bedside_grid(spark: SparkSession, root: str) -> DataFrame:
    """Coma score, weight, urine output, venous pressure and ventilator measures of both sources on their hourly grids."""
    both = {"timestamped": timestamped_bedside(TimestampedSource(spark, root)), "offset": offset_bedside(OffsetSource(spark, root))}
    return _by_source(both)


def _by_source(parts: Mapping[str, DataFrame]) -> DataFrame:
    one, two = (df.select(F.lit(source).alias("source"), "*") for source, df in parts.items())
    return one.unionByName(two)


def _stacked(wide: DataFrame, columns: Mapping[str, tuple]) -> DataFrame:
    """(stay_id, hours_in, variable, value, mask) rows from the (value, mask) columns of each variable."""
    rows = [F.struct(F.lit(name).alias("variable"), value.cast("double").alias("value"), mask.cast("int").alias("mask"))
            for name, (value, mask) in columns.items()]
    return wide.select("stay_id", "hours_in", F.inline(F.array(*rows)))


def _packed(wide: DataFrame, part: str, columns: Mapping[str, tuple]) -> DataFrame:
    """(stay_id, hours_in, part, values, masks): one row for each hour, in the order of the part's variables."""
    values, masks = zip(*(columns[name] for name in PARTS[part]))
    return wide.select("stay_id", "hours_in", F.lit(part).alias("part"), F.array(*[v.cast("double") for v in values]).alias("values"),
                       F.array(*[m.cast("int") for m in masks]).alias("masks"))


def measured_parts(vitals: DataFrame, lab_hours: DataFrame, bedside_hours: DataFrame) -> DataFrame:
    """The measured parts of every hour, as in ``hour_parts``."""
    vitals, lab_hours, bedside_hours = (df.withColumnRenamed(STAY, "stay_id") for df in (vitals, lab_hours, bedside_hours))
    seen = {v: (F.col(f"{v}_mean"), F.col(f"{v}_count") > 0) for v in CANONICAL_VITALS}
    means = {v: F.try_element_at("means", F.lit(v)) for v in LABS}
    beside = {v: (F.col(f"{v}_mean"), F.col(f"{v}_mask")) for v in BEDSIDE}
    return (_packed(vitals, "vitals", seen).unionByName(_packed(lab_hours, "labs", {v: (m, m.isNotNull()) for v, m in means.items()}))
            .unionByName(_packed(bedside_hours, "bedside", beside)))


def hour_parts(vitals: DataFrame, lab_hours: DataFrame, bedside_hours: DataFrame, cultures: DataFrame, treatments: DataFrame) -> DataFrame:
    """All 116 features of one source from its hourly tables, one row for each hour and part.

    Every table already covers the source's whole grid, so the parts are
    stacked and never joined.  In each part a stay's rows are together and in
    order of its hours.
    """
    vitals, lab_hours, bedside_hours, cultures, treatments = (
        by_stay(df.withColumnRenamed(STAY, "stay_id")) for df in (vitals, lab_hours, bedside_hours, cultures, treatments))
    fields = {f: (F.col(f"{f}_last"), F.col(f"{f}_mask")) for f in bedside.CULTURE_FIELDS}
    sites = {c: (F.col(c), F.lit(1)) for c in catalog.CULTURE_SITE_COLUMNS}
    flags = {f: (F.col(f), F.lit(1)) if f in treatments.columns else (F.lit(None), F.lit(0)) for f in FLAGS}
    return (measured_parts(vitals, lab_hours, bedside_hours).unionByName(_packed(cultures, "cultures", fields | sites))
            .unionByName(_packed(treatments, "treatments", flags)))


def _part_columns(part: str) -> dict[str, tuple]:
    return {name: (F.col("values")[i], F.col("masks")[i]) for i, name in enumerate(PARTS[part])}


def every_variable(hours: DataFrame, parts: Sequence[str] = tuple(PARTS)) -> DataFrame:
    """(stay_id, hours_in, variable, value, mask) rows of ``hour_parts``."""
    return reduce(DataFrame.unionByName, [_stacked(hours.where(F.col("part") == part), _part_columns(part)) for part in parts])


def without_gaps(hours: DataFrame, stats: Mapping[str, tuple[float | None, float | None]], stay_mean_fill: bool = True) -> DataFrame:
    """``every_variable`` with measured variables scaled and imputed, and 0 for NULL in the others.

    Stays are filled while an hour is still one row for each part, so that what
    is shuffled and sorted is a small part of the rows that come out.
    """
    filled = []
    for part, names in PARTS.items():
        rows, columns = hours.where(F.col("part") == part), _part_columns(part)
        if part in MEASURED_PARTS:
            wide = rows.select("stay_id", "hours_in", *[c for v, (value, mask) in columns.items() for c in (value.alias(f"{v}_mean"), mask.alias(f"{v}_count"))])
            rows = cleaning.impute(cleaning.zscore(wide, stats, names), "stay_id", "hours_in", names, stay_mean_fill, masks=True)
            columns = {v: (F.col(v), F.col(f"{v}_mask")) for v in names}
        filled.append(_stacked(rows, {v: (F.coalesce(value, F.lit(0.0)), mask) for v, (value, mask) in columns.items()}))
    return reduce(DataFrame.unionByName, filled)


def timestamped_measures(src: TimestampedSource) -> DataFrame:
    """Hourly vitals, labs and bedside measures of the timestamped source, one row for each hour and variable."""
    return every_variable(measured_parts(src.masked_vital_grid, timestamped_lab_hours(src), timestamped_bedside(src)), MEASURED_PARTS)


def fit_measures(hours: DataFrame) -> DataFrame:
    """(variable, n, mean, std) of every measured variable, also of those never observed."""
    names = hours.sparkSession.createDataFrame([(v,) for v in MEASURED], "variable string")
    fitted = cleaning.fit_long(hours.where(F.col("variable").isin(list(MEASURED))), ["variable"])
    return names.join(fitted, "variable", "left").fillna(0, ["n"])


def measured_hours(ts: TimestampedSource, off: OffsetSource) -> DataFrame:
    """Hourly vitals, labs and bedside measures of both sources, one row for each source, hour and variable."""
    offset = measured_parts(off.masked_vital_grid, offset_lab_hours(off), offset_bedside(off))
    return _by_source({"timestamped": timestamped_measures(ts), "offset": every_variable(offset, MEASURED_PARTS)})


def source_hours(ts: TimestampedSource, off: OffsetSource) -> dict[str, DataFrame]:
    """``hour_parts`` of each source."""
    return {"timestamped": hour_parts(ts.masked_vital_grid, timestamped_lab_hours(ts), timestamped_bedside(ts), ts.culture_grid, ts.intervention_matrix),
            "offset": hour_parts(off.masked_vital_grid, offset_lab_hours(off), offset_bedside(off), bedside.offset_cultures(off),
                                 bedside.offset_treatments(off))}


def feature_rows(ts: TimestampedSource, off: OffsetSource) -> dict[str, DataFrame]:
    """All features of each source, one row for each hour and variable, arranged as in ``hour_parts``."""
    return {source: every_variable(hours) for source, hours in source_hours(ts, off).items()}


def hourly_feature_table(spark: SparkSession, root: str, output_dir: str | None = None, hours: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write every feature of both sources as one table, a folder for each source, and return it.

    ``hours`` are saved ``source_hours``, which spare building them again.  Raises ``VariableSetError`` if a source with stays lacks a variable.
    """
    path = output_dir or sinks.default_output(spark, "features")
    parts = ({source: every_variable(rows) for source, rows in hours.items()} if hours
             else feature_rows(TimestampedSource(spark, root), OffsetSource(spark, root)))
    sinks.write_folders(parts, path, "source")
    written = spark.read.schema(_by_source(parts).schema).parquet(path)
    held: dict[str, set] = {}
    for source, variable in written.select("source", "variable").distinct().collect():
        held.setdefault(source, set()).add(variable)
    if any(names != set(VARIABLES) for names in held.values()):
        raise VariableSetError("the sources of the feature table hold different variables")
    return written.select("source", "stay_id", "hours_in", "variable", "value", "mask")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often each hourly variable is measured in either source, its mean and spread, and the standardised difference."""
    hours = measured_hours(TimestampedSource(spark, root), OffsetSource(spark, root))
    stats = []
    for name, source in (("ts", "timestamped"), ("off", "offset")):
        here = F.col("source") == source
        value = F.when(here, F.col("value"))
        stats += [F.try_divide(F.lit(100.0) * F.count(value), F.count_if(here)).alias(f"{name}_measured_pct"),
                  F.avg(value).alias(f"{name}_mean"), F.stddev_samp(value).alias(f"{name}_std")]
    names = spark.createDataFrame([(v,) for v in MEASURED], "variable string")
    spread = F.sqrt((F.col("ts_std") * F.col("ts_std") + F.col("off_std") * F.col("off_std")) / 2)
    return (names.join(hours.groupBy("variable").agg(*stats), "variable", "left")
            .select("variable", "ts_measured_pct", "off_measured_pct", "ts_mean", "off_mean", "ts_std", "off_std",
                    F.try_divide(F.col("off_mean") - F.col("ts_mean"), spread).alias("std_diff")))
