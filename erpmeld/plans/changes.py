"""Change documents (CDPOS): activity, latest values and late arrivals.

Change extracts repeat rows and arrive out of order; every report here counts
an exact repeat once where it says so and never drops a row for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.columns import SYSTEM
from erpmeld.functions.dates import MICROS_PER_DAY, parse_text_date, utc_midnight, utc_month
from erpmeld.operators.dedup import first_per_key
from erpmeld.plans.audits import union_all

LATE_AFTER_DAYS = 30


def order_change_counts(afko: DataFrame, cdpos: DataFrame) -> DataFrame:
    """Change documents, items and fields per production order, and the last change.

    Change rows are hash-partitioned by (system, order) once; removing exact
    repeats and counting per order both run on that partitioning.
    """
    changes = (
        cdpos.repartition(SYSTEM, "OBJECTID")
        .distinct()
        .groupBy(SYSTEM, F.col("OBJECTID").alias("AUFNR"))
        .agg(
            F.count_distinct("CHANGENR").alias("n_change_docs"),
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("TABNAME", "FNAME").alias("n_fields"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    orders = afko.select(SYSTEM, "AUFNR").distinct()
    joined = orders.join(changes, [SYSTEM, "AUFNR"], "left")
    return joined.select(
        SYSTEM,
        "AUFNR",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_change_docs", "n_items", "n_fields")],
        "last_changed_at",
    )


def change_activity_by_field(cdpos: DataFrame) -> DataFrame:
    """Monthly field changes per table, field and change kind (UTC months)."""
    return (
        cdpos.distinct()
        .groupBy(SYSTEM, "TABNAME", "FNAME", utc_month("changed_at").alias("month"), "CHNGIND")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("OBJECTID").alias("n_orders"),
        )
    )


def latest_field_values(cdpos: DataFrame) -> DataFrame:
    """Current value of each changed field: the latest change wins.

    Ties on the change time go to the larger change number, then the smaller
    new value (nulls last).  Late-extracted rows count like any other.
    """
    keys = [SYSTEM, "OBJECTID", "TABNAME", "FNAME"]
    order = [
        F.col("changed_at").desc(),
        F.col("CHANGENR").desc(),
        F.col("VALUE_NEW").asc_nulls_last(),
    ]
    return first_per_key(cdpos, keys, order).select(
        *keys, F.col("VALUE_NEW").alias("value"), "changed_at", "CHANGENR"
    )


def _arrival(df: DataFrame, table: str, event) -> DataFrame:
    rows = df.select(SYSTEM, event.alias("event_at"), "extracted_at").where(
        F.col("event_at").isNotNull()
    )
    delay_micros = F.unix_micros("extracted_at") - F.unix_micros("event_at")
    return rows.select(
        F.lit(table).alias("table_name"),
        SYSTEM,
        utc_month("event_at").alias("month"),
        (delay_micros > LATE_AFTER_DAYS * MICROS_PER_DAY).alias("late"),
        F.floor(delay_micros / MICROS_PER_DAY).alias("delay_days"),
    )


def late_arrival_report(afpo: DataFrame, cdpos: DataFrame) -> DataFrame:
    """Rows reaching the extracts more than 30 days after their business event,
    per table, system and event month.

    Events: an item's delivery date (00:00 UTC) and a change's time.
    """
    rows = union_all(
        [
            _arrival(afpo, "afpo", utc_midnight(parse_text_date("LTRMI"))),
            _arrival(cdpos, "cdpos", F.col("changed_at")),
        ]
    )
    return rows.groupBy("table_name", SYSTEM, "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("late").alias("n_late"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def finish_date_changes(cdpos: DataFrame) -> DataFrame:
    """How each order's basic finish date (AFKO GLTRP) moved according to its change documents.

    Over distinct update rows of that field: per (system, order) the number
    of changes, the value before the earliest change, the value after the
    latest one (as dates when valid), the net shift in days and the time of
    the latest change.  Earliest: by change time, then change number, then
    old value (nulls last); latest: by change time and change number
    descending, then new value (nulls last).  Both orders and the counts run
    on one partitioning by (system, order).
    """
    keys = [SYSTEM, "OBJECTID"]
    updates = (
        cdpos.where(
            (F.col("TABNAME") == "AFKO") & (F.col("FNAME") == "GLTRP") & (F.col("CHNGIND") == "U")
        )
        .select(*keys, "CHANGENR", "VALUE_OLD", "VALUE_NEW", "changed_at")
        .distinct()
    )
    earliest = Window.partitionBy(*keys).orderBy(
        F.col("changed_at").asc(), F.col("CHANGENR").asc(), F.col("VALUE_OLD").asc_nulls_last()
    )
    latest = Window.partitionBy(*keys).orderBy(
        F.col("changed_at").desc(), F.col("CHANGENR").desc(), F.col("VALUE_NEW").asc_nulls_last()
    )
    ranked = updates.withColumns(
        {"first": F.row_number().over(earliest) == 1, "last": F.row_number().over(latest) == 1}
    )
    per_order = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max(F.when(F.col("first"), F.col("VALUE_OLD"))).alias("old_text"),
        F.max(F.when(F.col("last"), F.col("VALUE_NEW"))).alias("new_text"),
        F.max("changed_at").alias("last_changed_at"),
    )
    first_date = parse_text_date("old_text")
    last_date = parse_text_date("new_text")
    return per_order.select(
        SYSTEM,
        F.col("OBJECTID").alias("AUFNR"),
        "n_changes",
        first_date.alias("first_gltrp"),
        last_date.alias("last_gltrp"),
        F.datediff(last_date, first_date).alias("net_shift_days"),
        "last_changed_at",
    )
