"""Whole extractions: cohort to a written hourly dataset, stage by stage.

Each run first checks that the tables and columns it reads exist (the report
is written as ``_source_contract``) and stops before any work if not.

The timestamped dataset has these tables on the same (stay, hour) grid or
stay set: vital (vital-sign means and counts, later scaled, imputed and
masked), labs (pooled lab variables, outliers blanked), lab_grid (every lab
variable in long form), bedside (coma score, weight, urine output, pressures),
cultures (last culture values and site columns), inv (intervention flags) and
static (with comorbidity flags).  Once gaps are filled it also has features:
all 116 hourly variables in long form, the measured ones scaled with the
statistics in feature_scaler.  The offset dataset has the same tables without
labs and scaler.

Stages are saved through the stage cache (cohort first), so a stopped run
resumes from its finished stages.  The exit point decides how far cleaning
goes: Raw, Outlier_removal, Impute or All (with the split).  The vital,
intervention and static tables are checked to cover the same stays before
anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.config import DEFAULT, EXIT_POINTS, ExtractConfig
from wardgrid.operators import cleaning
from wardgrid.operators.learning import SPLITS, split_by_hash
from wardgrid.plans import bedside, diagnoses, features
from wardgrid.plans.modelling import sequences
from wardgrid.plans.offsets import STAY, OffsetSource
from wardgrid.plans.timestamped import VITALS, TimestampedSource
from wardgrid.sources import sinks
from wardgrid.sources.contract import JOB_TABLES, require_sources
from wardgrid.sources.sinks import default_output
from wardgrid.sources.stage_cache import StageCache
from wardgrid.sources.tables import table_version


class KeySetError(RuntimeError):
    """The vital, intervention and static outputs do not cover the same stays."""


class ScalerError(ValueError):
    """A saved scaler lacks measured variables."""


def _read_scaler(spark: SparkSession, path: str) -> DataFrame:
    """A saved ``feature_scaler``: one row for each variable of the catalogue."""
    scaler = spark.read.parquet(path)
    missing = set(features.MEASURED) - {r["variable"] for r in scaler.select("variable").distinct().collect()}
    if missing:
        raise ScalerError(f"{path} has no statistics of {sorted(missing)[:5]}; pass a dataset's feature_scaler")
    return scaler


def _reached(cfg: ExtractConfig, point: str) -> bool:
    return EXIT_POINTS.index(cfg.exit_point) >= EXIT_POINTS.index(point)


def _versions(spark: SparkSession, root: str, source: str) -> dict:
    """What tells these very tables from changed ones in a stage's key."""
    versions = {table: table_version(spark, root, table) for table in JOB_TABLES[source]}
    return {"root": root, "tables": versions}


def _params(data: dict, cfg: ExtractConfig, *names: str) -> dict:
    base = data | {"age_min": cfg.age_min, "los_min": cfg.los_min, "los_max": cfg.los_max,
            "patient_group": cfg.patient_group.lower(), "custom_ids": list(cfg.custom_ids or ()), "ids_file": cfg.ids_file,
            "width_hours": cfg.width_hours}
    base.update({n: getattr(cfg, n) for n in names})
    return base


def _check_keys(vital: DataFrame, inv: DataFrame, static: DataFrame, key: str) -> None:
    sets = [vital.select(key).distinct(), inv.select(key).distinct(), static.select(key).distinct()]
    bad = 0
    for a in sets:
        for b in sets:
            bad += a.join(b, key, "left_anti").limit(1).count()
    if bad:
        raise KeySetError("vital, intervention and static outputs cover different stays")


def _by_split(rows: DataFrame, key: str, splits: DataFrame | None, make: Callable[[DataFrame], DataFrame]) -> dict[str | None, DataFrame]:
    """``make`` of the rows of each split, or of all rows under None."""
    if splits is None:
        return {None: make(rows)}
    stays = splits.withColumnRenamed(splits.columns[0], key)
    return {split: make(rows.join(stays.where(F.col("split") == split), key, "left_semi")) for split in SPLITS}


def _long_tables(lab_hours: DataFrame, hours: DataFrame | None, scaler: DataFrame | None, cfg: ExtractConfig, key: str,
                 splits: DataFrame | None) -> dict[str, dict[str | None, DataFrame]]:
    """The tables with a row for each hour and variable, by split; a stay's hours are arranged before they become so many rows."""
    tables = {"lab_grid": _by_split(lab_hours, key, splits, lambda rows: features.every_lab(features.by_stay(rows, key), key))}
    if hours is not None:
        stats = cleaning.collect_stats(scaler)
        tables["features"] = _by_split(hours, "stay_id", splits, lambda rows: features.without_gaps(
            rows, stats, cfg.stay_mean_fill).withColumnRenamed("stay_id", key))
    return tables


def _write(output_dir: str, tables: dict[str, DataFrame], key: str, split: bool, long: dict[str, dict[str | None, DataFrame]]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        part = "split" if split and "split" in df.columns else None
        if "hours_in" in df.columns:
            sinks.write_panel(df, path, key, part)
        else:
            sinks.write_table(df, path, part)
        rows.append((name, path))
    for name, parts in long.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        if None in parts:
            sinks.write_table(parts[None], path)
        else:
            sinks.write_folders(parts, path, "split")
        rows.append((name, path))
    spark = next(iter(tables.values())).sparkSession
    counts = [(n, p, spark.read.parquet(p).count()) for n, p in rows]
    return spark.createDataFrame(counts, "table string, path string, rows long")


def extract_timestamped(spark: SparkSession, root: str, output_dir: str | None = None,
                        config: ExtractConfig = DEFAULT, cache_dir: str | None = None,
                        force: bool = False, cache: StageCache | None = None) -> DataFrame:
    """Run the timestamped-source extraction up to ``config.exit_point`` and write it.

    Returns (table, path, rows) of the written tables.
    """
    output_dir = output_dir or default_output(spark, "timestamped")
    contract = require_sources(spark, root, "timestamped")
    sinks.write_table(contract, f"{output_dir.rstrip('/')}/_source_contract")
    cache = cache or StageCache(spark, cache_dir or f"{output_dir.rstrip('/')}/_stages", force)
    src, data = TimestampedSource(spark, root, config), _versions(spark, root, "timestamped")
    src.use_stage("cohort", cache.get("cohort", _params(data, config), lambda: src.cohort))
    vital = cache.get("vital_raw", _params(data, config), lambda: src.hourly_vital_grid)
    inv = cache.get("interventions", _params(data, config), lambda: src.intervention_matrix)
    static = cache.get("static", _params(data, config), lambda: src.static_table.join(
        diagnoses.timestamped_flags(src.t), "stay_id", "left"))
    _check_keys(vital, inv, static, "stay_id")
    labs = cache.get("labs", _params(data, config, "no_removal"), lambda: src.lab_grid)
    cultures = cache.get("cultures", _params(data, config), lambda: src.culture_grid)
    lab_hours = cache.get("lab_grid", _params(data, config, "no_removal") | {"rows": "hours"}, lambda: features.timestamped_lab_hours(src))
    beside = cache.get("bedside", _params(data, config, "no_removal"), lambda: features.timestamped_bedside(src))
    tables = {"vital": vital, "inv": inv, "static": static, "labs": labs, "bedside": beside, "cultures": cultures}
    hours = feature_scaler = splits = None
    if _reached(config, "Outlier_removal"):
        src.use_stage("hourly_vital_grid", vital)
        masked = cache.get("vital_masked", _params(data, config, "no_removal"), lambda: src.masked_vital_grid)
        tables["vital"] = masked
    if _reached(config, "Impute"):
        scaler = cache.get("scaler", _params(data, config, "no_removal"), lambda: src.scaler(masked))
        stats = cleaning.collect_stats(scaler)
        final = cache.get("vital_imputed", _params(data, config, "no_removal", "stay_mean_fill"),
                          lambda: src.imputed_vital_grid(cleaning.zscore(masked, stats, VITALS), masks=True))
        hours = cache.get("features", _params(data, config, "no_removal") | {"rows": "hours"},
                          lambda: features.hour_parts(masked, lab_hours, beside, cultures, inv))
        feature_scaler = cache.get("feature_scaler", _params(data, config, "no_removal"),
                                   lambda: features.fit_measures(features.every_variable(hours, features.MEASURED_PARTS)))
        tables.update(vital=final, scaler=scaler, feature_scaler=feature_scaler)
    split = _reached(config, "All")
    if split:
        splits = cache.get("split", _params(data, config, "seed"), lambda: split_by_hash(src.cohort, "stay_id",
                                                                                          config.seed))
        tables = {name: df.join(splits, "stay_id") if "stay_id" in df.columns else df for name, df in tables.items()}
    return _write(output_dir, tables, "stay_id", split, _long_tables(lab_hours, hours, feature_scaler, config, "stay_id", splits))


def extract_offsets(spark: SparkSession, root: str, output_dir: str | None = None,
                    config: ExtractConfig = DEFAULT, scaler_path: str | None = None,
                    cache_dir: str | None = None, force: bool = False, own_statistics: bool = False,
                    cache: StageCache | None = None) -> DataFrame:
    """Run the offset-source extraction, scaled with the timestamped source's statistics.

    ``scaler_path`` points at the ``feature_scaler`` of a timestamped dataset;
    without it the statistics are fitted from the timestamped tables under
    ``root``, or from the offset source itself if ``own_statistics``.
    """
    if scaler_path and own_statistics:
        raise ValueError("pass a saved scaler or ask for own statistics, not both")
    output_dir = output_dir or default_output(spark, "offsets")
    contract = require_sources(spark, root, "offsets")
    sinks.write_table(contract, f"{output_dir.rstrip('/')}/_source_contract")
    foreign = _reached(config, "Impute") and not (scaler_path or own_statistics)
    if foreign:
        require_sources(spark, root, "timestamped")
    cache = cache or StageCache(spark, cache_dir or f"{output_dir.rstrip('/')}/_stages", force)
    src, data = OffsetSource(spark, root, config), _versions(spark, root, "offsets")
    src.use_stage("cohort", cache.get("cohort", _params(data, config), lambda: src.cohort))
    vital = cache.get("vital_raw", _params(data, config), lambda: src.hourly_vital_grid)
    keys = [STAY, "hours_in"]

    inv = cache.get("treatments", _params(data, config),
                    lambda: bedside.offset_treatments(src).join(src.order_span_hours(), keys))
    cultures = cache.get("cultures", _params(data, config), lambda: bedside.offset_cultures(src))
    static = cache.get("static", _params(data, config), lambda: src.cohort.join(
        src.stay_window.select(STAY, "max_hours"), STAY).join(diagnoses.offset_flags(src.t).withColumnRenamed("stay_id", STAY), STAY, "left"))
    _check_keys(vital, inv, static, STAY)
    lab_hours = cache.get("lab_grid", _params(data, config, "no_removal") | {"rows": "hours"}, lambda: features.offset_lab_hours(src))
    beside = cache.get("bedside", _params(data, config, "no_removal"),
                       lambda: features.offset_bedside(src).withColumnRenamed("stay_id", STAY))
    tables = {"vital": vital, "bedside": beside, "cultures": cultures, "inv": inv, "static": static}
    hours = scaler = splits = None
    if _reached(config, "Outlier_removal"):
        src.use_stage("hourly_vital_grid", vital)
        masked = cache.get("vital_masked", _params(data, config, "no_removal"), lambda: src.masked_vital_grid)
        tables["vital"] = masked
    if _reached(config, "Impute"):
        hours = cache.get("features", _params(data, config, "no_removal") | {"rows": "hours"},
                          lambda: features.hour_parts(masked, lab_hours, beside, cultures, inv))
        if scaler_path:
            scaler = _read_scaler(spark, scaler_path)
        elif foreign:
            # A list of stays names those of the offset source, so it does not apply here.
            everyone = replace(config, custom_ids=None, ids_file=None)
            scaler = cache.get("foreign_scaler", _params(_versions(spark, root, "timestamped"), everyone, "no_removal"),
                               lambda: features.fit_measures(features.timestamped_measures(TimestampedSource(spark, root, everyone))))
        else:
            scaler = cache.get("own_scaler", _params(data, config, "no_removal"),
                               lambda: features.fit_measures(features.every_variable(hours, features.MEASURED_PARTS)))
        stats = cleaning.collect_stats(scaler)
        final = cache.get("vital_imputed", _params(data, config, "no_removal", "stay_mean_fill") | {"scaler": stats},
                          lambda: src.imputed(src.scaled_with(stats), masks=True))
        tables.update(vital=final, feature_scaler=scaler)
    split = _reached(config, "All")
    if split:
        splits = cache.get("split", _params(data, config, "seed"), lambda: split_by_hash(src.cohort, STAY,
                                                                                          config.seed))
        tables = {name: df.join(splits, STAY) if STAY in df.columns else df for name, df in tables.items()}
    return _write(output_dir, tables, STAY, split, _long_tables(lab_hours, hours, scaler, config, STAY, splits))


def compile_dataset(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One matrix of all hourly features per stay, with split and mortality label, from a written dataset of either source.

    The series are those of ``modelling.sequences``.
    """
    d = dataset_dir.rstrip("/")
    static = spark.read.parquet(f"{d}/static")
    key, outcome = (STAY, "hosp_mort") if STAY in static.columns else ("stay_id", "mort_hosp")
    hours = spark.read.parquet(f"{d}/features").withColumnRenamed(key, "stay_id")
    stays = static.select(F.col(key).alias("stay_id"), "split", F.col(outcome).cast("int").alias("mort_hosp"))
    return sequences(hours, ["stay_id"]).join(stays, "stay_id").select("stay_id", "split", "n_hours", "mort_hosp", "seq")


def compile_from_sources(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Extract the timestamped dataset (exit point All), then compile its sequences."""
    output_dir = output_dir or default_output(spark, "compiled")
    extract_timestamped(spark, root, output_dir)
    return compile_dataset(spark, output_dir)


def resume_extraction(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Run the extraction of each source so that it stops after its Raw stages, then restart it to All.

    The restart reads every stage whose parameters match from the stage
    cache and computes only the rest.  Returns (source, stage, path, reused) of
    the restarted runs.
    """
    output_dir = (output_dir or default_output(spark, "resume")).rstrip("/")
    reports = []
    for source, run, options in (("timestamped", extract_timestamped, {}),
                                 ("offset", extract_offsets, {"scaler_path": f"{output_dir}/timestamped/restarted/feature_scaler"})):
        folder = f"{output_dir}/{source}"
        run(spark, root, f"{folder}/first", ExtractConfig(exit_point="Raw"), cache_dir=f"{folder}/_stages")
        stages = StageCache(spark, f"{folder}/_stages")
        run(spark, root, f"{folder}/restarted", ExtractConfig(), cache=stages, **options)
        reports.append(stages.report().select(F.lit(source).alias("source"), "*"))
    return reports[0].unionByName(reports[1])
