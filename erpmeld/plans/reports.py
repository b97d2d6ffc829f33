"""Reports over the products and the raw extracts.

All reports are grouped aggregations with partial (map-side) aggregation, so
skewed groups such as a plant or material with a large share of the items
are pre-reduced in every task.  Top-k and ranking reports rank already
aggregated rows; ``top_n_per_key`` keeps at most k rows per task and key
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.columns import SYSTEM
from erpmeld.functions.dates import DEFAULT_AS_OF, as_of_date, parse_text_date, utc_midnight
from erpmeld.functions.delivery import MAKE_TO_ORDER
from erpmeld.functions.predicates import is_blank_or_null
from erpmeld.operators.dedup import top_n_per_key
from erpmeld.plans.materials import rank_valuations

#: Keys that the items of one material are spread over when it is looked up.
SALTS = 16

# Delivery performance ---------------------------------------------------------


def delivery_bucket_summary(process_order: DataFrame) -> DataFrame:
    """Rows per delivery bucket and system, with the share of the system's rows."""
    counts = process_order.groupBy(SYSTEM, "late_delivery_bucket").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy(SYSTEM))
    return counts.withColumn("share", F.col("n_rows") / total)


def _on_time_rows(process_order: DataFrame) -> DataFrame:
    return process_order.where(F.col("on_time_flag").isNotNull())


def on_time_rate_by_plant_month(process_order: DataFrame) -> DataFrame:
    """Monthly on-time rate and mean deviation per plant (month of delivery)."""
    return (
        _on_time_rows(process_order)
        .groupBy(SYSTEM, "DWERK", F.trunc("LTRMI", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("on_time_flag") == 1).alias("n_on_time"),
            F.avg("actual_on_time_deviation").alias("avg_deviation"),
        )
        .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_items"))
        .select(SYSTEM, "DWERK", "month", "n_items", "n_on_time", "on_time_rate", "avg_deviation")
    )


def late_materials_top(process_order: DataFrame, order_material_rows: DataFrame, k: int = 20) -> DataFrame:
    """The k materials per system with most items finished after plan (negative deviation).

    ``process_order`` comes without material attributes.  An item counts once
    for each row its material has in ``order_material_rows``, as in the product,
    and once if it has none.  Items are counted before that lookup, so a
    material with a large share of the items is one row in the join.
    """
    repeats = order_material_rows.groupBy(SYSTEM, "MATNR").agg(F.count(F.lit(1)).alias("repeats"))
    times = F.coalesce("repeats", F.lit(1))
    per_material = (
        process_order.where(F.col("MATNR").isNotNull())
        .groupBy(SYSTEM, "MATNR")
        .agg(
            F.count_if(F.col("actual_on_time_deviation") < 0).alias("n_late"),
            F.count("actual_on_time_deviation").alias("n_items"),
        )
        .where(F.col("n_late") > 0)
        .join(repeats, [SYSTEM, "MATNR"], "left")
        .withColumns({"n_late": F.col("n_late") * times, "n_items": F.col("n_items") * times})
    )
    ranked = top_n_per_key(
        per_material, [SYSTEM], [F.col("n_late").desc(), F.col("MATNR").asc()], k
    )
    return ranked.select(SYSTEM, F.col("rank").cast("int"), "MATNR", "n_late", "n_items")


def mrp_controller_ranking(process_order: DataFrame) -> DataFrame:
    """MRP controllers ranked by on-time rate within each system (equal rates share a rank).

    The ranking window holds one row per controller of a system; controller
    codes are a small, bounded configuration domain (three characters).
    """
    per_controller = (
        _on_time_rows(process_order)
        .groupBy(SYSTEM, "DISPO")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("on_time_flag") == 1).alias("n_on_time"),
        )
        .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_items"))
    )
    w = Window.partitionBy(SYSTEM).orderBy(F.col("on_time_rate").desc())
    return per_controller.select(
        SYSTEM, "DISPO", "n_items", "on_time_rate", F.dense_rank().over(w).cast("int").alias("rank")
    )


def mto_share_by_plant(process_order: DataFrame) -> DataFrame:
    """Share of make-to-order items per plant."""
    return (
        process_order.groupBy(SYSTEM, "DWERK")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("mto_vs_mts_flag") == MAKE_TO_ORDER).alias("n_mto"),
        )
        .withColumn("mto_share", F.col("n_mto") / F.col("n_items"))
    )


def overdue_open_items(
    process_order: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Undelivered items whose finish date lies before the as-of date, per plant."""
    cutoff = as_of_date(as_of)
    overdue = process_order.where(
        F.col("POSNR").isNotNull()
        & F.col("LTRMI").isNull()
        & (F.col("finish_date") < cutoff)
    ).withColumn("days", F.datediff(cutoff, F.col("finish_date")))
    return overdue.groupBy(SYSTEM, "DWERK").agg(
        F.count(F.lit(1)).alias("n_overdue"),
        F.max("days").cast("int").alias("max_days_overdue"),
        F.avg("days").alias("avg_days_overdue"),
    )


def sales_order_delivery(process_order: DataFrame) -> DataFrame:
    """Per sales order: items, items with a known outcome, on time, and whether all were."""
    rows = process_order.where(~is_blank_or_null("KDAUF"))
    return (
        rows.groupBy(SYSTEM, "KDAUF")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count("on_time_flag").alias("n_known"),
            F.count_if(F.col("on_time_flag") == 1).alias("n_on_time"),
        )
        .withColumn(
            "all_on_time",
            (F.col("n_known") == F.col("n_items")) & (F.col("n_on_time") == F.col("n_items")),
        )
    )


def on_time_by_material_type(process_order: DataFrame) -> DataFrame:
    """On-time rate and mean deviation per material type (null: unknown or filtered)."""
    return (
        _on_time_rows(process_order)
        .groupBy(SYSTEM, "MTART")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("on_time_flag") == 1).alias("n_on_time"),
            F.avg("actual_on_time_deviation").alias("avg_deviation"),
        )
        .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_items"))
        .select(SYSTEM, "MTART", "n_items", "on_time_rate", "avg_deviation")
    )


def approx_deviation_quantiles(process_order: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the deviation per plant.

    ``percentile_approx`` keeps a bounded sketch per group and task, merged
    after the shuffle; its rank error is about n/accuracy.
    """
    q = F.percentile_approx("actual_on_time_deviation", [0.5, 0.9], accuracy)
    return (
        process_order.where(F.col("actual_on_time_deviation").isNotNull())
        .groupBy(SYSTEM, "DWERK")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            SYSTEM,
            "DWERK",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_distinct_materials(afpo: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct materials per plant (HyperLogLog++), exact row counts."""
    return (
        afpo.where(F.col("MATNR").isNotNull())
        .groupBy(SYSTEM, "DWERK")
        .agg(
            F.approx_count_distinct("MATNR", rsd=relative_sd).alias("n_materials"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


# Order extracts ---------------------------------------------------------------


def reschedule_by_order_type(afko: DataFrame, aufk: DataFrame) -> DataFrame:
    """How often and how far basic finish dates moved from the original, per order type."""
    headers = afko.select(SYSTEM, "AUFNR", parse_text_date("GLTRP").alias("GLTRP"))
    master = aufk.select(
        SYSTEM, "AUFNR", "AUART", parse_text_date("ZZGLTRP_ORIG").alias("ZZGLTRP_ORIG")
    )
    pairs = headers.join(master, [SYSTEM, "AUFNR"], "inner").where(
        F.col("GLTRP").isNotNull() & F.col("ZZGLTRP_ORIG").isNotNull()
    )
    moved = F.col("GLTRP") != F.col("ZZGLTRP_ORIG")
    return pairs.groupBy(SYSTEM, "AUART").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(moved).alias("n_moved"),
        F.avg(F.when(moved, F.datediff("GLTRP", "ZZGLTRP_ORIG"))).alias("avg_shift_days"),
    )


def lead_time_by_controller(afko: DataFrame) -> DataFrame:
    """Planned lead time (basic finish minus basic start) per MRP controller."""
    rows = afko.select(
        SYSTEM,
        "DISPO",
        F.datediff(parse_text_date("GLTRP"), parse_text_date("GSTRP")).alias("lead"),
    ).where(F.col("lead").isNotNull())
    return rows.groupBy(SYSTEM, "DISPO").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("lead").alias("avg_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
    )


def order_status_by_month(afko: DataFrame) -> DataFrame:
    """Orders per basic start month: open, started (actual start only), finished."""
    rows = afko.select(
        SYSTEM,
        parse_text_date("GSTRP").alias("start"),
        parse_text_date("GSTRI").isNotNull().alias("started"),
        parse_text_date("GLTRI").isNotNull().alias("finished"),
    ).where(F.col("start").isNotNull())
    return (
        rows.groupBy(SYSTEM, F.trunc("start", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("started") & ~F.col("finished")).alias("n_started"),
            F.count_if(F.col("finished")).alias("n_finished"),
        )
        .withColumn("n_open", F.col("n_orders") - F.col("n_started") - F.col("n_finished"))
    )


def order_completeness(
    afko: DataFrame, afpo: DataFrame, aufk: DataFrame, mara: DataFrame, order_material_rows: DataFrame
) -> DataFrame:
    """Referential gaps between the order extracts, per system.

    Orders are distinct (system, AUFNR) and items distinct (system, AUFNR,
    POSNR).  Each check is a keyed left join that tags rows, so no table is
    compared with another as a whole.  Materials are looked up once, under
    ``SALTS`` keys each, so the items of a frequent one are spread over tasks.

    All lookups grow with the extracts, and their size is underestimated (few columns
    of a well compressed file, materials before they get ``SALTS`` keys).  They are
    joined by sort-merge, as a broadcast would gather them in the driver.
    """
    headers = afko.select(SYSTEM, "AUFNR").distinct()
    item_orders = afpo.select(SYSTEM, "AUFNR").distinct().withColumn("has_items", F.lit(True))
    master_orders = aufk.select(SYSTEM, "AUFNR").distinct().withColumn("has_master", F.lit(True))
    header_gaps = (
        headers.join(item_orders.hint("merge"), [SYSTEM, "AUFNR"], "left")
        .join(master_orders.hint("merge"), [SYSTEM, "AUFNR"], "left")
        .groupBy(SYSTEM)
        .agg(
            F.count_if(F.col("has_items").isNull()).alias("headers_without_items"),
            F.count_if(F.col("has_master").isNull()).alias("headers_without_master"),
        )
    )
    known = mara.select(SYSTEM, "MATNR").distinct().withColumn("known", F.lit(True))
    live = order_material_rows.select(SYSTEM, "MATNR").distinct().withColumn("live", F.lit(True))
    status = known.join(live.hint("merge"), [SYSTEM, "MATNR"], "left")
    salted = status.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    tagged = (
        afpo.select(SYSTEM, "AUFNR", "POSNR", "MATNR")
        .join(headers.withColumn("has_header", F.lit(True)).hint("merge"), [SYSTEM, "AUFNR"], "left")
        .withColumn("salt", F.pmod(F.hash("AUFNR", "POSNR"), F.lit(SALTS)))
        .join(salted.hint("merge"), [SYSTEM, "MATNR", "salt"], "left")
    )
    per_item = tagged.groupBy(SYSTEM, "AUFNR", "POSNR").agg(
        F.bool_or(F.col("has_header").isNull()).alias("orphan"),
        F.bool_or(F.col("MATNR").isNotNull() & F.col("known").isNull()).alias("unknown"),
        F.bool_or(F.col("known").isNotNull() & F.col("live").isNull()).alias("inactive"),
    )
    item_gaps = per_item.groupBy(SYSTEM).agg(
        F.count_if("orphan").alias("items_without_header"),
        F.count_if("unknown").alias("items_unknown_material"),
        F.count_if("inactive").alias("items_inactive_material"),
    )
    counts = [
        "headers_without_items",
        "headers_without_master",
        "items_without_header",
        "items_unknown_material",
        "items_inactive_material",
    ]
    joined = header_gaps.join(item_gaps, SYSTEM, "full_outer")
    return joined.select(SYSTEM, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


# Material data ----------------------------------------------------------------


def material_price_by_company(local_material: DataFrame) -> DataFrame:
    """Average standard unit price (STPRS / PEINH) and coverage per company and currency."""
    priced = F.col("STPRS").isNotNull() & (F.col("PEINH") > 0)
    return local_material.groupBy(SYSTEM, "BUKRS", "WAERS").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(priced).alias("n_priced"),
        F.avg(F.when(priced, F.col("STPRS") / F.col("PEINH"))).alias("avg_unit_price"),
    )


def unvalued_material_plants(local_material: DataFrame) -> DataFrame:
    """Local material rows without valuation, and where the lookup chain broke."""
    unvalued = local_material.where(
        F.col("VPRSV").isNull() & F.col("STPRS").isNull() & F.col("VERPR").isNull()
    )
    reason = (
        F.when(F.col("MANDT").isNull(), F.lit("no_master"))
        .when(F.col("BWKEY").isNull(), F.lit("no_plant"))
        .otherwise(F.lit("no_valuation"))
    )
    return unvalued.select(SYSTEM, "MATNR", "WERKS", reason.alias("reason"))


def inter_key_collisions(local_material: DataFrame) -> DataFrame:
    """Inter-system key strings shared by different (system, material, plant) tuples."""
    return (
        local_material.groupBy("primary_key_inter")
        .agg(F.count_distinct(F.struct(SYSTEM, "MATNR", "WERKS")).alias("n_tuples"))
        .where(F.col("n_tuples") >= 2)
    )


def material_plant_fanout(local_material: DataFrame) -> DataFrame:
    """Rows per recorded group size (join fan-out before the survivor was kept)."""
    return local_material.groupBy(SYSTEM, "no_of_duplicates").agg(F.count(F.lit(1)).alias("n_rows"))


def multi_company_areas(area_rows: DataFrame) -> DataFrame:
    """Valuation areas mapped to two or more company codes."""
    return (
        area_rows.groupBy(SYSTEM, "MANDT", "BWKEY")
        .agg(F.count_distinct("BUKRS").alias("n_companies"), F.min("BUKRS").alias("min_bukrs"))
        .where(F.col("n_companies") >= 2)
    )


def cross_system_material_overlap(
    plant_rows: DataFrame, left_system: str = "ERP_A", right_system: str = "ERP_B"
) -> DataFrame:
    """(material, plant) pairs active in both systems, compared exactly."""
    pairs = plant_rows.where(F.col("MATNR").isNotNull())
    left = pairs.where(F.col(SYSTEM) == left_system).select("MATNR", "WERKS")
    right = pairs.where(F.col(SYSTEM) == right_system).select("MATNR", "WERKS")
    return left.intersect(right)


def global_material_crosswalk(
    material_rows: DataFrame, left_system: str = "ERP_A", right_system: str = "ERP_B"
) -> DataFrame:
    """Per global material number: the local numbers carrying it in each system."""
    rows = material_rows.where(F.col("global_material_number").isNotNull())

    def local(system: str):
        return F.when((F.col(SYSTEM) == system) & F.col("MATNR").isNotNull(), F.col("MATNR"))

    return (
        rows.groupBy("global_material_number")
        .agg(
            F.count_distinct(local(left_system)).alias("n_local_a"),
            F.count_distinct(local(right_system)).alias("n_local_b"),
            F.min(local(left_system)).alias("min_matnr_a"),
            F.min(local(right_system)).alias("min_matnr_b"),
        )
        .withColumn("in_both", (F.col("n_local_a") > 0) & (F.col("n_local_b") > 0))
    )


def valuation_winner_conflicts(mbew: DataFrame) -> DataFrame:
    """Groups whose default valuation winner is deleted or split, with the active winner's price.

    Both winner sets come from windows on (system, material, area), so the
    join between them reuses that partitioning.
    """
    default = rank_valuations(mbew).where(
        F.col("LVORM").isNotNull() | F.col("BWTAR").isNotNull()
    )
    active = rank_valuations(mbew, active_only=True).select(
        SYSTEM, "MATNR", "BWKEY", F.col("STPRS").alias("active_stprs")
    )
    return default.join(active, [SYSTEM, "MATNR", "BWKEY"], "left").select(
        SYSTEM,
        "MATNR",
        "BWKEY",
        F.col("LVORM").isNotNull().alias("winner_deleted"),
        F.col("BWTAR").isNotNull().alias("winner_split"),
        F.col("STPRS").alias("default_stprs"),
        "active_stprs",
    )


def global_material_delivery(process_order: DataFrame) -> DataFrame:
    """On-time delivery per global material number across all systems.

    Rows of the process order product with a global number and a known
    outcome (repeats counted), grouped across systems by the global number:
    the harmonized view of one material's delivery performance.
    """
    rows = process_order.where(
        F.col("global_material_number").isNotNull() & F.col("on_time_flag").isNotNull()
    )
    return (
        rows.groupBy("global_material_number")
        .agg(
            F.count_distinct(SYSTEM).alias("n_systems"),
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(F.col("on_time_flag") == 1).alias("n_on_time"),
            F.avg("actual_on_time_deviation").alias("avg_deviation"),
        )
        .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_items"))
        .select(
            "global_material_number", "n_systems", "n_items", "n_on_time", "on_time_rate", "avg_deviation"
        )
    )


def material_price_spread(local_material: DataFrame) -> DataFrame:
    """Standard unit prices of one global material across systems, per currency.

    Over priced local material rows (STPRS set, PEINH > 0) with a global
    material number: per (global number, currency) the systems and plants
    carrying a price, and the lowest and highest unit price.  A wide spread
    for the same material flags valuations to harmonize; prices are compared
    only within one currency, and rows without a known currency are left out.
    """
    priced = local_material.where(
        F.col("global_material_number").isNotNull() & F.col("WAERS").isNotNull() & F.col("STPRS").isNotNull() & (F.col("PEINH") > 0)
    ).withColumn("unit_price", F.col("STPRS") / F.col("PEINH"))
    return (
        priced.groupBy("global_material_number", "WAERS")
        .agg(
            F.count_distinct(SYSTEM).alias("n_systems"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
        .withColumn(
            "spread_ratio",
            F.when(F.col("min_unit_price") > 0, F.col("max_unit_price") / F.col("min_unit_price")),
        )
    )


def cross_system_plant_conflicts(
    plant_rows: DataFrame, left_system: str = "ERP_A", right_system: str = "ERP_B"
) -> DataFrame:
    """Plant codes present in both systems, with their names and valuation areas side by side.

    Repeated plant rows of one system are copies, so each system contributes
    one row per plant.  ``same_name`` and ``same_area`` compare exactly,
    with two nulls counting as equal.
    """
    per_system = plant_rows.select(SYSTEM, "WERKS", "NAME1", "BWKEY").distinct()
    left = per_system.where(F.col(SYSTEM) == left_system).select(
        "WERKS", F.col("NAME1").alias("name_a"), F.col("BWKEY").alias("bwkey_a")
    )
    right = per_system.where(F.col(SYSTEM) == right_system).select(
        "WERKS", F.col("NAME1").alias("name_b"), F.col("BWKEY").alias("bwkey_b")
    )
    both = left.join(right, "WERKS", "inner")
    return both.select(
        "WERKS",
        "name_a",
        "name_b",
        "bwkey_a",
        "bwkey_b",
        F.col("name_a").eqNullSafe(F.col("name_b")).alias("same_name"),
        F.col("bwkey_a").eqNullSafe(F.col("bwkey_b")).alias("same_area"),
    )


def extract_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and first and last extraction time per extract table and system.

    Covers the tables that record when each row was extracted.
    """
    frames = [
        df.groupBy(SYSTEM).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        ).select(F.lit(name).alias("table_name"), SYSTEM, "n_rows", "first_extracted_at", "last_extracted_at")
        for name, df in tables.items()
        if "extracted_at" in df.columns
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def price_change_by_material(mbewh: DataFrame) -> DataFrame:
    """Unit prices that differ from the previous known one of the same system, material and area.

    The unit price is the standard price (control S) or moving average (V) per
    price unit; extracts without a usable one are passed over, so a gap hides no
    movement.  Differences up to a millionth count as none.
    """
    keys = [SYSTEM, "MATNR", "BWKEY"]
    price = F.when(F.col("VPRSV") == "S", F.col("STPRS")).when(F.col("VPRSV") == "V", F.col("VERPR"))
    usable = price.isNotNull() & ~F.isnan(price) & (F.col("PEINH") > 0) & ~F.isnan("PEINH")
    known = mbewh.where(usable).groupBy(*keys, "extract_date").agg(F.min(price / F.col("PEINH")).alias("unit_price"))
    earlier = Window.partitionBy(*keys).orderBy("extract_date")
    moved = known.withColumns(
        {"previous_date": F.lag("extract_date").over(earlier), "previous_price": F.lag("unit_price").over(earlier)}
    ).where("abs(unit_price - previous_price) > 1e-6 * greatest(abs(unit_price), abs(previous_price))")
    return moved.select(
        *keys,
        "extract_date",
        "previous_date",
        "previous_price",
        "unit_price",
        (F.try_divide("unit_price", "previous_price") - 1).alias("change_ratio"),
    )


def open_order_backlog_by_week(
    items: DataFrame, afko: DataFrame, aufk: DataFrame, completed: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Open order items per plant and week of their planned finish, as of a date.

    ``items`` has one row per order item.  An item is open until its completion
    flag in ``completed`` was set before ``as_of``; orders created later are left
    out.  The finish date is the original one of the order master, else the
    header's; of several the latest.  Weeks are named by their Monday.
    """
    cutoff, order = as_of_date(as_of), [SYSTEM, "AUFNR"]
    headers = afko.groupBy(*order).agg(F.max(parse_text_date("GLTRP")).alias("planned"))
    original = parse_text_date("ZZGLTRP_ORIG")
    masters = aufk.groupBy(*order).agg(
        F.min(parse_text_date("ERDAT")).alias("created"),
        F.max(original).alias("original"),
        F.count_if(original.isNull()).alias("n_without"),
    )
    done = completed.where((F.col("ELIKZ") == "X") & (F.col("completed_at").isNull() | (F.col("completed_at") < utc_midnight(cutoff))))
    finish = F.when(F.col("n_without") == 0, F.col("original")).otherwise(F.greatest("original", "planned"))
    rows = (
        items.join(done.select(*order, "POSNR").distinct(), [*order, "POSNR"], "left_anti")
        .join(headers, order)
        .join(masters, order, "left")
        .where(F.col("created").isNull() | (F.col("created") < cutoff))
        .withColumn("finish", finish)
    )
    return rows.groupBy(SYSTEM, "DWERK", F.trunc("finish", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("AUFNR").alias("n_orders"),
        F.count_if(F.col("finish") < cutoff).alias("n_overdue"),
    )
