"""Prediction tasks, feature sequences and baseline models on the hourly dataset.

Tasks, as (observation window ``thresh``, ``gap``) in hourly buckets:
hospital mortality (24, 4), acute respiratory failure (2, 4) and (6, 4), and
shock (2, 4) and (6, 4).  Features of a stay are 36 hourly series (eleven
imputed vitals, their observation masks and fourteen intervention flags);
a task's feature vector is the first ``thresh`` hours, feature-major.

Models are logistic regression and random forests with balanced class weights.
The feature table is checkpointed before the many fits, so each fit reads it
instead of recomputing the extraction.  Fitted models are saved, and reports
about them load them while the source tables are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardgrid.config import DEFAULT, ExtractConfig
from wardgrid.functions.time import hour_bucket
from wardgrid.operators import learning, metrics
from wardgrid.operators.forest import ForestModel, Tree
from wardgrid.operators.readings import bucket_stats_long
from wardgrid.plans.timestamped import (INTERVENTIONS, PEEP_UPPER, PEEP_VARIABLES, SHOCK_DRUGS, VITALS,
                                        TimestampedSource)
from wardgrid.session import checkpoint_dir, keep_small
from wardgrid.sources.sinks import default_output, write_report, write_table
from wardgrid.sources.stage_cache import fingerprint
from wardgrid.sources.tables import TIMESTAMPED_TABLES, path_exists, table_version

GAP = 4
TASKS = (("mortality_24", "mortality", 24), ("arf_2", "arf", 2), ("arf_6", "arf", 6),
         ("shock_2", "shock", 2), ("shock_6", "shock", 6))
SEQ_FEATURES = (*VITALS, *[f"{v}_mask" for v in VITALS], *INTERVENTIONS)
MODELS = ("lr", "rf")
FOLDS = 5
FOLD_SEED = 42
RESAMPLE_SEED = 11


@dataclass
class Fitted:
    """A fitted model, or the constant score of training rows that lack a second class."""

    model: LogisticRegressionModel | ForestModel | None
    constant: float = 0.5

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the positive-class probability ``prob`` in place of their features."""
        if self.model is None:
            return rows.select("task", "stay_id", "split", "label", F.lit(self.constant).alias("prob"))
        pred = self.model.transform(rows)
        return pred.select("task", "stay_id", "split", "label", learning.positive_probability(pred).alias("prob"))


class Benchmark:
    """Labels, sequences and models for one timestamped-source table root.

    Models and reports go to ``output_dir``; without it, to a folder of the
    shared checkpoint folder that belongs to these tables and options alone.
    Only the named tasks get rows.
    """

    def __init__(self, spark: SparkSession, root: str, config: ExtractConfig = DEFAULT,
                 output_dir: str | None = None, tasks: Sequence[str] = tuple(name for name, _, _ in TASKS)):
        self.spark = spark
        self.root = root
        self.src = TimestampedSource(spark, root, config)
        self.cfg = config
        self._output_dir = output_dir
        self.tasks = tasks

    @cached_property
    def output_dir(self) -> str:
        if self._output_dir:
            return self._output_dir.rstrip("/")
        base = checkpoint_dir(self.spark)
        if not base:
            raise ValueError("pass an output folder or set spark.checkpoint.dir")
        return f"{base.rstrip('/')}/wardgrid-benchmark/{fingerprint({'root': self.root, 'config': asdict(self.cfg)})}"

    @cached_property
    def model_dir(self) -> str:
        """The models of these very tables: changed tables get a new folder."""
        versions = [table_version(self.spark, self.root, name) for name in TIMESTAMPED_TABLES]
        return f"{self.output_dir}/models/{fingerprint({'tables': versions, 'features': SEQ_FEATURES, 'forest': Tree._fields, 'config': asdict(self.cfg)})}"

    # ---- splits and labels ---------------------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        """(stay_id, split); kept like the cohort, since every task reads it."""
        return keep_small(learning.split_by_hash(self.src.cohort, "stay_id", self.cfg.seed))

    @cached_property
    def stays(self) -> DataFrame:
        return self.src.static_table.select("stay_id", (F.col("max_hours") + 1).alias("n_hours"), "mort_hosp")

    def label_mortality(self, thresh: int = 24, gap: int = GAP) -> DataFrame:
        s = self.stays.filter((F.col("n_hours") >= thresh + gap) & F.col("mort_hosp").isNotNull())
        return s.join(self.split, "stay_id").select("stay_id", "split", F.col("mort_hosp").cast("int").alias("label"))

    @cached_property
    def arf_onsets(self) -> DataFrame:
        """(stay_id, onset_hour) of stays with respiratory failure; kept, since each window reads it."""
        vent = (self.src.intervention_hours(("vent",)).filter(F.col("vent") == 1)
                .select("stay_id", "hours_in"))
        starts = self.src.stay_window.select("stay_id", "icu_intime")
        peep = (self.src.extra_values(PEEP_VARIABLES)
                .select("stay_id", "charttime", "variable", F.col("value_num").alias("value"))
                .join(starts, "stay_id")
                .withColumn("hours_in", hour_bucket("icu_intime", "charttime", self.cfg.width_hours)))
        stats = bucket_stats_long(peep, ["stay_id", "hours_in"])
        masked = stats.filter((F.col("count") > 0) & ~((F.col("variable") == PEEP_VARIABLES[0])
                                                        & (F.col("mean") > PEEP_UPPER)))
        hours = vent.unionByName(masked.select("stay_id", "hours_in"))
        return keep_small(hours.groupBy("stay_id").agg(F.min("hours_in").alias("onset_hour")))

    @cached_property
    def shock_onsets(self) -> DataFrame:
        """(stay_id, onset_hour) of stays with a vasopressor; kept, since each window reads it."""
        va = self.src.intervention_hours(SHOCK_DRUGS)
        cond = None
        for d in SHOCK_DRUGS:
            cond = (F.col(d) == 1) if cond is None else cond | (F.col(d) == 1)
        return keep_small(va.filter(cond).groupBy("stay_id").agg(F.min("hours_in").alias("onset_hour")))

    def label_onset(self, kind: str, threshes: tuple[int, ...] = (2, 6), gap: int = GAP) -> DataFrame:
        onsets = self.arf_onsets if kind == "arf" else self.shock_onsets
        out = None
        for t in threshes:
            part = learning.onset_label(onsets, self.stays, "stay_id", t, gap)
            out = part if out is None else out.unionByName(part)
        return out

    # ---- sequences and feature vectors --------------------------------------------
    @cached_property
    def hourly_features(self) -> DataFrame:
        """One row per grid hour with the 36 features."""
        return join_features(self.src.imputed_vital_grid(masks=True), self.src.intervention_matrix)

    @cached_property
    def sequences(self) -> DataFrame:
        """One row per stay: the 36 hourly series, each ordered by hour.

        The per-stay list is bounded by the length-of-stay limit, so the
        collect never grows with the data.
        """
        return build_sequences(self.hourly_features, self.stays.join(self.split, "stay_id"))

    def task_rows(self) -> DataFrame:
        """(task, stay_id, split, label, thresh) of each task.

        These are exactly the rows of the flattened feature table (every cohort
        stay has a full sequence), so jobs that need only labels and splits
        start here instead of building the features.
        """
        parts = []
        if "mortality_24" in self.tasks:
            parts.append(self.label_mortality(24).select(F.lit("mortality_24").alias("task"), "stay_id", "split", "label",
                                                         F.lit(24).alias("thresh")))
        for kind in ("arf", "shock"):
            threshes = tuple(thresh for name, of, thresh in TASKS if of == kind and name in self.tasks)
            if threshes:
                lab = self.label_onset(kind, threshes).join(self.split, "stay_id")
                parts.append(lab.select(F.concat(F.lit(kind + "_"), F.col("thresh").cast("string")).alias("task"),
                                        "stay_id", "split", "label", "thresh"))
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def flat(self) -> DataFrame:
        """(task, stay_id, split, label, features): first thresh hours, feature-major."""
        window = self.hourly_features.filter(F.col("hours_in") < max(thresh for _, _, thresh in TASKS))
        starts = build_sequences(window, self.stays.join(self.split, "stay_id"))
        rows = self.task_rows().join(starts.select("stay_id", "seq"), "stay_id")
        feats = F.flatten(F.transform("seq", lambda a: F.slice(a, 1, F.col("thresh")))).cast("array<double>")
        return rows.select("task", "stay_id", "split", "label", feats.alias("features"))

    def pad(self) -> DataFrame:
        seqs = self.sequences
        longest = int(self.stays.agg(F.max("n_hours")).first()[0] or 0)
        pad = F.col("n_hours")
        padded = F.transform("seq", lambda a: F.concat(a, F.array_repeat(F.lit(-3.0).cast("float"),
                                                                          F.lit(longest) - pad)))
        mask = F.concat(F.array_repeat(F.lit(0), pad), F.array_repeat(F.lit(1), F.lit(longest) - pad))
        return seqs.select("stay_id", padded.alias("padded"), mask.alias("pad_mask"))

    # ---- models ----------------------------------------------------------------------
    @cached_property
    def training_table(self) -> DataFrame:
        """The flattened features, written before the fits with a folder for each task, so that a fit reads its own rows alone.

        ``fold_rank`` of train and dev rows gives the fold for any number of folds.
        """
        ranks = learning.fold_ranks(self._fold_rows(), ["task"], "stay_id", FOLD_SEED)
        rows = self.flat.select("task", "stay_id", "split", "label", learning.to_vector())
        rows = rows.join(ranks, ["task", "stay_id"], "left")
        if not checkpoint_dir(self.spark):
            return rows.persist()
        path = default_output(self.spark, "training")
        write_table(rows, path, "task")
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def fit(self, model: str, train: DataFrame, **params) -> Fitted:
        """One class-balanced model of ``train``, which holds the rows of one task."""
        classes = learning.class_weights(train, ["task"]).collect()
        if len(classes) < 2:
            return Fitted(None, float(classes[0]["label"]) if classes else 0.5)
        est = (learning.logistic("weight", sum(c["n_class"] for c in classes), **params) if model == "lr"
               else learning.forest("weight", **params))
        # Two numbers: as literals they spare every pass of the fit a join.
        weight = F.create_map(*[F.lit(x) for c in classes for x in (c["label"], c["weight"])])[F.col("label")]
        return Fitted(est.fit(train.withColumn("weight", weight)))

    def fit_task(self, task: str, model: str, save_as: str | None = None, **params) -> Fitted:
        """Fit on the task's train and dev rows and save the model."""
        fitted = self.fit(model, self.training_rows(task), **params)
        if fitted.model is not None:
            path = f"{self.model_dir}/{save_as or f'{model}_{task}'}"
            if model == "lr":
                fitted.model.write().overwrite().save(path)
            else:
                fitted.model.save(self.spark, path)
        return fitted

    def saved_or_fitted(self, task: str, model: str) -> Fitted:
        """The saved model of a task; fitted and saved first if there is none."""
        path = f"{self.model_dir}/{model}_{task}"
        # The data folder is written last, so its marker tells that the model is whole.
        if path_exists(self.spark, f"{path}/data/_SUCCESS"):
            return Fitted(LogisticRegressionModel.load(path) if model == "lr" else ForestModel.load(self.spark, path))
        return self.fit_task(task, model)

    def training_rows(self, task: str) -> DataFrame:
        return self.training_table.filter((F.col("task") == task) & F.col("split").isin("train", "dev"))

    def test_rows(self, task: str) -> DataFrame:
        return self.training_table.filter((F.col("task") == task) & (F.col("split") == "test"))

    def predictions(self) -> DataFrame:
        """(task, stay_id, split, label, prob, model) of every test row under the saved models."""
        self.training_table  # built once, before the fits start together
        pairs = [(task, model) for task, _, _ in TASKS for model in MODELS]
        fitted = learning.run_concurrently(lambda pair: self.saved_or_fitted(*pair), pairs, workers=4)
        out = None
        for (task, model), f in zip(pairs, fitted):
            part = f.score(self.test_rows(task)).withColumn("model", F.lit(model))
            out = part if out is None else out.unionByName(part)
        return out

    def _fold_rows(self) -> DataFrame:
        return self.task_rows().filter(F.col("split").isin("train", "dev")).select("task", "stay_id", "label")

    def folds(self, stratified: bool = False) -> DataFrame:
        groups = ["task", "label"] if stratified else ["task"]
        return learning.assign_folds(self._fold_rows(), groups, "stay_id", FOLDS, FOLD_SEED).select(
            "task", "stay_id", "fold")

    def fold_scores(self, task: str, model: str, k: int = FOLDS, **params) -> DataFrame:
        """(fold, label, score) of each fold's rows under a model of the others, scored once."""
        data = self.training_rows(task)
        fold = F.col("fold_rank") % k

        def one_fold(f):
            pred = self.fit(model, data.filter(fold != f), **params).score(data.filter(fold == f))
            return learning.materialize(pred.select(F.lit(f).alias("fold"), "label", F.col("prob").alias("score")))

        return reduce(DataFrame.unionByName, learning.run_concurrently(one_fold, range(k)))

    def cross_validate(self, task: str, model: str, k: int = FOLDS, **params) -> list[float | None]:
        """ROC area of each fold under a model of the others."""
        return fold_areas([self.fold_scores(task, model, k, **params)], [k])[0]


def fold_areas(scores: list[DataFrame], folds: list[int]) -> list[list[float | None]]:
    """ROC area of each fold of several cross-validations, given their fold scores and numbers of folds; all found together."""
    scored = reduce(DataFrame.unionByName, [rows.withColumn("run", F.lit(i)) for i, rows in enumerate(scores)])
    scored = learning.materialize(scored.coalesce(scored.sparkSession.sparkContext.defaultParallelism))
    areas = {(r["run"], r["fold"]): r["auc"] for r in metrics.auroc(scored, ["run", "fold"]).collect()}
    return [[areas.get((i, f)) for f in range(k)] for i, k in enumerate(folds)]


def _auc(pred: DataFrame) -> float | None:
    """ROC area of one task's scored rows, which are scored once, though the area takes several passes."""
    rows = metrics.auroc(learning.materialize(pred.select("task", "label", "prob")).withColumnRenamed("prob", "score"), ["task"]).collect()
    return rows[0]["auc"] if rows else None


def join_features(vitals: DataFrame, treatments: DataFrame) -> DataFrame:
    """The 36 features of each hour of ``vitals`` (imputed, with masks); what is missing is 0."""
    keys = ["stay_id", "hours_in"]
    j = vitals.join(treatments, keys, "left")
    return j.select(*keys, *[F.coalesce(F.col(f).cast("float"), F.lit(0.0).cast("float")).alias(f)
                             for f in SEQ_FEATURES])


def build_sequences(hourly: DataFrame, stays: DataFrame, features=SEQ_FEATURES) -> DataFrame:
    """Per stay, one hour-ordered series per feature.

    ``hourly`` has (stay_id, hours_in, features...); ``stays`` has
    (stay_id, split, n_hours, mort_hosp).  The per-stay list is bounded by
    the length-of-stay limit, so the collect never grows with the data.
    """
    rows = hourly.groupBy("stay_id").agg(F.array_sort(F.collect_list(F.struct(
        "hours_in", F.array(*[F.col(f).cast("float") for f in features]).alias("v")))).alias("_rows"))
    seq = F.array(*[F.transform("_rows", _element(i)) for i in range(len(features))])
    out = rows.select("stay_id", seq.alias("seq"))
    return out.join(stays, "stay_id").select("stay_id", "split", F.col("n_hours").cast("int"),
                                            F.col("mort_hosp").cast("int"), "seq")


def _element(i: int):
    """Function picking feature i of a per-hour row (for ``transform``)."""
    return lambda r: r["v"][i]


def _cv_stats(aucs):
    vals = [a for a in aucs if a is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, (sum((a - mean) ** 2 for a in vals) / len(vals)) ** 0.5


# ---- runnable jobs: (spark, root) -> DataFrame -----------------------------------

def split_stays(spark: SparkSession, root: str) -> DataFrame:
    """Whole cohort stays to train, dev and test with exact 70/10/20 sizes."""
    return Benchmark(spark, root).split


def label_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Hospital-mortality task rows (window 24 h, gap 4 h)."""
    return Benchmark(spark, root).label_mortality(24)


def label_onset_arf(spark: SparkSession, root: str) -> DataFrame:
    """Respiratory-failure task rows by first ventilation or PEEP hour."""
    return Benchmark(spark, root).label_onset("arf")


def label_onset_shock(spark: SparkSession, root: str) -> DataFrame:
    """Shock task rows by first vasopressor hour."""
    return Benchmark(spark, root).label_onset("shock")


def stay_sequences(spark: SparkSession, root: str) -> DataFrame:
    """One 36-feature hourly matrix per cohort stay."""
    return Benchmark(spark, root).sequences


def flatten_window(spark: SparkSession, root: str) -> DataFrame:
    """Per task, the first thresh hours of each eligible stay as one vector."""
    return Benchmark(spark, root).flat


def pad_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences right-padded with -3 to a common length, with a padding mask."""
    return Benchmark(spark, root).pad()


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights per task over train and dev rows."""
    rows = Benchmark(spark, root).task_rows().filter(F.col("split").isin("train", "dev"))
    return learning.class_weights(rows, ["task"])


def balanced_resample(spark: SparkSession, root: str) -> DataFrame:
    """As many class-balanced draws with replacement as there are mortality training rows."""
    b = Benchmark(spark, root)
    rows = learning.materialize(b.task_rows().filter((F.col("task") == "mortality_24") & (F.col("split") == "train"))
                                .select("stay_id", "label"))
    return learning.balanced_draws(spark, rows, "stay_id", rows.count(), RESAMPLE_SEED)


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Five near-equal folds per task over train and dev rows."""
    return Benchmark(spark, root).folds()


def train_logistic(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Class-balanced L2 logistic regression per task; coefficients, position -1 the intercept.

    A task whose rows are all of one class has no model to fit: its
    coefficients are 0 and its intercept is NULL.
    """
    b = Benchmark(spark, root, output_dir=output_dir)
    rows = []
    for task, _, thresh in TASKS:
        model = b.fit_task(task, "lr").model
        coef = model.coefficients.toArray().tolist() if model else [0.0] * (len(SEQ_FEATURES) * thresh)
        rows += [(task, i, float(c)) for i, c in enumerate(coef)] + [(task, -1, float(model.intercept) if model else None)]
    return spark.createDataFrame(rows, "task string, position int, coef double")


def train_forest(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Class-balanced 100-tree random forest per task, with its test ROC area."""
    b = Benchmark(spark, root, output_dir=output_dir)
    out = []
    for task, _, _ in TASKS:
        fitted = b.fit_task(task, "rf")
        out.append((task, b.training_rows(task).count(), 100, _auc(fitted.score(b.test_rows(task)))))
    return spark.createDataFrame(out, "task string, n_train long, n_trees int, test_auc double")


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold ROC area per task and model, with mean and population std."""
    b = Benchmark(spark, root)
    b.training_table  # built once, before the fits start together
    pairs = [(t, m) for t, _, _ in TASKS for m in MODELS]
    scores = learning.run_concurrently(lambda pair: b.fold_scores(*pair), pairs, workers=4)
    rows = [(*pair, aucs, *_cv_stats(aucs)) for pair, aucs in zip(pairs, fold_areas(scores, [FOLDS] * len(pairs)))]
    return spark.createDataFrame(rows, "task string, model string, fold_auc array<double>, cv_auc_mean double, "
                                       "cv_auc_std double")


def feature_importance(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Importance per feature summed over the window's hours, ranked per task and model.

    Reads the saved models and fits only those that are missing.  All features
    count 0 where a task has one class only.
    """
    b = Benchmark(spark, root, output_dir=output_dir)
    rows = []
    for task, _, thresh in TASKS:
        for name in MODELS:
            model = b.saved_or_fitted(task, name).model
            if model is None:
                vals = [0.0] * (len(SEQ_FEATURES) * thresh)
            elif name == "lr":
                vals = [abs(c) for c in model.coefficients.toArray()]
            else:
                vals = model.importances.tolist()
            for i, feature in enumerate(SEQ_FEATURES):
                rows.append((task, name, feature, float(sum(vals[i * thresh:(i + 1) * thresh]))))
    df = spark.createDataFrame(rows, "task string, model string, feature string, importance double")
    w = Window.partitionBy("task", "model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def class_balance(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Total, positive, negative and percent positive per task; also written as CSV."""
    b = Benchmark(spark, root, output_dir=output_dir)
    agg = b.task_rows().groupBy("task").agg(F.count(F.lit(1)).alias("n_total"), F.sum("label").alias("n_pos"))
    out = learning.materialize(agg.select(
        "task", F.col("n_total").cast("long"), F.col("n_pos").cast("long"),
        (F.col("n_total") - F.col("n_pos")).cast("long").alias("n_neg"),
        F.round(100.0 * F.col("n_pos") / F.col("n_total"), 2).alias("pct_pos")))
    write_report(out, f"{b.output_dir}/class_balance")
    return out


def run_benchmark(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Five tasks by two class-balanced models: test and cross-validated metrics.

    Models, the results table and the per-stay test predictions are written
    under ``output_dir`` (default: a folder in the session's checkpoint folder).
    """
    b = Benchmark(spark, root, output_dir=output_dir)
    b.training_table  # built once, before the fits start together

    def one(pair):
        task, model = pair
        pred = learning.materialize(b.fit_task(task, model).score(b.test_rows(task)).withColumn("model", F.lit(model)))
        return pred, b.fold_scores(task, model)

    pairs = [(t, m) for t, _, _ in TASKS for m in MODELS]
    done = learning.run_concurrently(one, pairs, workers=4)
    # The measures of all models are found together, not in ten times as many small jobs.
    preds = reduce(DataFrame.unionByName, [pred for pred, _ in done])
    scored = preds.withColumnRenamed("prob", "score")
    sizes = preds.groupBy("task", "model").agg(F.count(F.lit(1)), F.sum("label"))
    found = [{(r["task"], r["model"]): r for r in df.collect()}
             for df in (sizes, metrics.auroc(scored, ["task", "model"]), metrics.average_precision(scored, ["task", "model"]))]
    rows = []
    for pair, aucs in zip(pairs, fold_areas([scores for _, scores in done], [FOLDS] * len(pairs))):
        size, area, precision = (of.get(pair) for of in found)
        rows.append((*pair, size[2] if size else 0, int(size[3] or 0) if size else 0, area["auc"] if area else None,
                     precision["ap"] if precision else None, *_cv_stats(aucs)))
    results = spark.createDataFrame(rows, "task string, model string, n_test long, n_pos_test long, test_auc double, "
                                          "test_ap double, cv_auc_mean double, cv_auc_std double")
    write_report(results, f"{b.output_dir}/results")
    write_report(preds, f"{b.output_dir}/predictions", one_file=False)
    return results


def prediction_table(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Every test-split stay with demographics and per-task labels and probabilities.

    The probabilities are those of the saved models; missing ones are fitted
    first.  The table is also written as CSV under ``output_dir`` (default: a
    folder in the session's checkpoint folder).
    """
    b = Benchmark(spark, root, output_dir=output_dir)
    test = b.split.filter(F.col("split") == "test").select("stay_id")
    demo = b.src.cohort.select("stay_id", "subject_id", "age", "gender", "race")
    cols = []
    for task, _, _ in TASKS:
        mine = F.col("task") == task
        cols.append(F.max(F.when(mine, F.col("label"))).cast("int").alias(f"{task}_label"))
        cols += [F.max(F.when(mine & (F.col("model") == m), F.col("prob"))).alias(f"{task}_{m}") for m in MODELS]
    wide = b.predictions().groupBy("stay_id").agg(*cols)
    out = learning.materialize(test.join(demo, "stay_id", "left").join(wide, "stay_id", "left").select(
        "stay_id", "subject_id", "age", "gender", "race", *[c for c in wide.columns if c != "stay_id"]))
    write_report(out, f"{b.output_dir}/prediction_table", one_file=False)
    return out


TUNE_TRIALS = 15
TUNE_SEED = 2024


def _draw_settings(model: str, trials: int, seed: int) -> list[dict]:
    """Seeded random search over the same ranges as the published tuning."""
    import random

    rng = random.Random(f"{seed}:{model}")
    out = []
    for _ in range(trials):
        if model == "lr":
            out.append({"c": round(rng.uniform(0.01, 5.0), 4), "l1_ratio": round(rng.uniform(0.0, 1.0), 4)})
        else:
            leaf = rng.randint(1, 11)
            split = rng.randint(2, 11)
            out.append({"n_trees": rng.randint(50, 200), "max_depth": rng.randint(3, 30),
                        # Spark has no minimum split size; a split needs two children of
                        # min_instances rows, so the larger of the two limits is kept.
                        "min_instances": max(leaf, (split + 1) // 2),
                        "feature_subset": str(round(rng.uniform(0.2, 1.0), 3)),
                        "subsampling": round(rng.uniform(0.2, 1.0), 3)})
    return out


def tune_model(spark: SparkSession, root: str, task: str = "mortality_24", output_dir: str | None = None) -> DataFrame:
    """Best of 15 seeded settings per model by cross-validated ROC area, refitted on train+dev."""
    import json

    b = Benchmark(spark, root, output_dir=output_dir)
    b.training_table  # built once, before the fits start together
    jobs = [(m, i + 1, s) for m in MODELS for i, s in enumerate(_draw_settings(m, TUNE_TRIALS, TUNE_SEED))]

    def one(job):
        model, trial, setting = job
        folds = 5 if model == "lr" else 2
        mean, _ = _cv_stats(b.cross_validate(task, model, k=folds, **setting))
        return model, trial, json.dumps(setting, sort_keys=True), mean

    rows = learning.run_concurrently(one, jobs, workers=4)
    best = {}
    for model, trial, setting, auc in rows:
        key = (-1.0 if auc is None else auc, -trial)
        if model not in best or key > best[model][0]:
            best[model] = (key, trial, setting)
    for model, (_, trial, setting) in best.items():
        b.fit_task(task, model, save_as=f"tuned_{model}_{task}", **json.loads(setting))
    out = [(m, t, s, a, best[m][1] == t) for m, t, s, a in rows]
    return spark.createDataFrame(out, "model string, trial int, setting string, cv_auc double, chosen boolean")


def cross_source_eval(spark: SparkSession, root: str) -> DataFrame:
    """Mortality models trained on the timestamped source, scored on every split of the offset source.

    The shared features are the first 24 hours of the canonical vitals both
    sources chart (scaled with the timestamped statistics, imputed) and their
    observation masks; the offset source is split with the same rule.  One row
    per model and scored set: ROC area on the training source's test split, on
    each offset split, and the change.
    """
    from wardgrid.operators import cleaning
    from wardgrid.plans.offsets import CANONICAL_VITALS, OffsetSource

    thresh, gap = 24, GAP
    shared = [v for v in VITALS if v in CANONICAL_VITALS]
    ts = TimestampedSource(spark, root)
    off = OffsetSource(spark, root)
    stats = cleaning.collect_stats(ts.scaler())

    def features(imputed: DataFrame, masks: DataFrame, key: str) -> DataFrame:
        cols = [*shared, *[f"{v}_mask" for v in shared]]
        h = imputed.join(masks, [key, "hours_in"]).filter(F.col("hours_in") < thresh)
        rows = h.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
            "hours_in", F.array(*[F.col(c).cast("double") for c in cols]).alias("v")))).alias("_r"),
            F.count(F.lit(1)).alias("_h"))
        seq = F.flatten(F.array(*[F.transform("_r", _element(i)) for i in range(len(cols))]))
        return rows.filter(F.col("_h") == thresh).select(F.col(key).alias("stay_id"), seq.alias("features"))

    ts_masked = ts.masked_vital_grid
    ts_feat = features(ts.imputed_vital_grid(cleaning.zscore(ts_masked, stats, VITALS)),
                       ts.observation_mask(ts_masked), "stay_id")
    ts_rows = (ts.static_table.filter((F.col("max_hours") + 1 >= thresh + gap) & F.col("mort_hosp").isNotNull())
               .select("stay_id", F.col("mort_hosp").cast("int").alias("label"))
               .join(learning.split_by_hash(ts.cohort, "stay_id", 41), "stay_id"))
    off_masked = off.masked_vital_grid
    off_masks = cleaning.observation_mask(off_masked, ["patientunitstayid", "hours_in"], CANONICAL_VITALS)
    off_feat = features(off.imputed(off.scaled_with(stats)), off_masks, "patientunitstayid")
    off_rows = (off.cohort.filter(F.col("hosp_mort").isNotNull()
                                  & (F.floor(F.col("unitdischargeoffset") / 60) + 1 >= thresh + gap))
                .select(F.col("patientunitstayid").alias("stay_id"), F.col("hosp_mort").cast("int").alias("label"))
                .join(learning.split_by_hash(off.cohort.withColumnRenamed("patientunitstayid", "stay_id"),
                                             "stay_id", 41), "stay_id"))
    train_src = learning.materialize(ts_rows.join(ts_feat, "stay_id").select(
        F.lit("mortality_24").alias("task"), "stay_id", "split", "label", learning.to_vector()))
    other = learning.materialize(off_rows.join(off_feat, "stay_id").select(
        F.lit("mortality_24").alias("task"), "stay_id", "split", "label", learning.to_vector()))
    b = Benchmark(spark, root)
    results = []
    for model in MODELS:
        fitted = b.fit(model, train_src.filter(F.col("split").isin("train", "dev")))
        own = _auc(fitted.score(train_src.filter(F.col("split") == "test")))
        scored = learning.materialize(fitted.score(other)).withColumnRenamed("prob", "score").withColumn(
            "split", F.explode(F.array("split", F.lit("all"))))
        found = {r["split"]: r for r in metrics.auroc(scored, ["split"]).collect()}
        for split in ("train", "dev", "test", "all"):
            n, auc = (found[split]["n"], found[split]["auc"]) if split in found else (0, None)
            change = None if auc is None or own is None else auc - own
            results.append((model, split, n, own, auc, change))
    return spark.createDataFrame(results, "model string, scored_split string, n long, source_test_auc double, "
                                          "other_source_auc double, auc_change double")
