"""All recorded events of single stays, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.plans.timestamped import VASOACTIVE_DRUGS, TimestampedSource
from wardgrid.plans.timestamped_sql import COHORT_TIMESTAMPED_SQL

# The result of ``stay_timeline``, for DuckDB.
STAY_TIMELINE_SQL = f"""
WITH cohort AS (SELECT stay_id, i.subject_id, i.icu_intime, i.icu_outtime FROM ({COHORT_TIMESTAMPED_SQL}) JOIN icustay_detail i USING (stay_id)),
drugs AS (UNPIVOT (SELECT stay_id, starttime, {', '.join(VASOACTIVE_DRUGS)} FROM vasoactive_agent)
               ON {', '.join(VASOACTIVE_DRUGS)} INTO NAME item VALUE number),
by_stay AS (
    SELECT stay_id, charttime AS event_time, 'chartevents' AS kind, itemid::VARCHAR AS item, value AS detail, valuenum AS number FROM chartevents
    UNION ALL SELECT stay_id, starttime, 'inputevents', itemid::VARCHAR, amountuom, amount FROM inputevents
    UNION ALL SELECT stay_id, starttime, 'ventilation', ventilation_status, NULL, NULL FROM ventilation
    UNION ALL SELECT stay_id, starttime, 'vasoactive_agent', item, NULL, number FROM drugs),
by_subject AS (
    SELECT subject_id, charttime AS event_time, 'labevents' AS kind, itemid::VARCHAR AS item, value AS detail, valuenum AS number FROM labevents
    UNION ALL SELECT subject_id, coalesce(charttime, chartdate), 'microbiologyevents', spec_type_desc, org_name, NULL FROM microbiologyevents),
events AS (
    SELECT c.stay_id, e.event_time, e.kind, e.item, e.detail, e.number FROM by_stay e JOIN cohort c USING (stay_id)
    WHERE e.event_time BETWEEN c.icu_intime AND c.icu_outtime
    UNION SELECT c.stay_id, e.event_time, e.kind, e.item, e.detail, e.number FROM by_subject e JOIN cohort c USING (subject_id)
    WHERE e.event_time BETWEEN c.icu_intime AND c.icu_outtime)
SELECT stay_id, row_number() OVER (PARTITION BY stay_id ORDER BY event_time, kind, item NULLS FIRST, detail NULLS FIRST, number NULLS FIRST) AS position,
       event_time, kind, item, detail, number
FROM events
"""


def stay_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event of each cohort stay, numbered from 1 in order of time.

    Lab results and cultures belong to a stay through the patient, other events
    by the stay's id.  Equal times go by kind, item, detail and number.
    """
    src = TimestampedSource(spark, root)
    stays = src.stay_window.select("stay_id", "subject_id", "icu_intime", "icu_outtime")

    def events(table: str, key: str, time: Column, item: Column, detail: Column | None = None, number: Column | None = None) -> DataFrame:
        rows = src.t(table).select(F.col(key), time.alias("event_time"), F.lit(table).alias("kind"), item.cast("string").alias("item"),
                                   (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
                                   (number if number is not None else F.lit(None)).cast("double").alias("number"))
        return rows.join(stays, key).where(F.col("event_time").between(F.col("icu_intime"), F.col("icu_outtime"))).select(
            "stay_id", "event_time", "kind", "item", "detail", "number")

    c = F.col
    drugs = F.array_compact(F.array(*[F.when(c(d).isNotNull(), F.struct(F.lit(d).alias("item"), c(d).alias("number"))) for d in VASOACTIVE_DRUGS]))
    running = (src.t("vasoactive_agent").select("stay_id", c("starttime").alias("event_time"), F.inline(drugs)).join(stays, "stay_id")
               .where(c("event_time").between(c("icu_intime"), c("icu_outtime")))
               .select("stay_id", "event_time", F.lit("vasoactive_agent").alias("kind"), "item", F.lit(None).cast("string").alias("detail"), "number"))
    parts = [events("chartevents", "stay_id", c("charttime"), c("itemid"), c("value"), c("valuenum")),
             events("labevents", "subject_id", c("charttime"), c("itemid"), c("value"), c("valuenum")),
             events("inputevents", "stay_id", c("starttime"), c("itemid"), c("amountuom"), c("amount")),
             events("ventilation", "stay_id", c("starttime"), c("ventilation_status")),
             events("microbiologyevents", "subject_id", F.coalesce("charttime", "chartdate"), c("spec_type_desc"), c("org_name"))]
    for part in parts:
        running = running.unionByName(part)
    # A stay's events are bounded by the length-of-stay limit once repeated rows are gone.
    order = Window.partitionBy("stay_id").orderBy("event_time", "kind", "item", "detail", "number")
    return running.distinct().select("stay_id", F.row_number().over(order).cast("long").alias("position"), "event_time", "kind", "item", "detail", "number")
