"""Production over time: load curves, plans as they once stood, where delays arise, and value.

Every report reduces the items to counts or sums before it spreads them over days or
joins them to materials, so neither a long-running order nor a popular material
multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.columns import SYSTEM
from erpmeld.functions.dates import DEFAULT_AS_OF, as_of_date, parse_text_date
from erpmeld.operators.dedup import ascending_nulls_last, first_per_key
from erpmeld.operators.drift import DECIMAL_TEXT
from erpmeld.plans.orders import order_items
from erpmeld.session import written
from erpmeld.streaming.item_upsert import latest_items

PLAN_FIELDS = ("GLTRP", "GSTRP", "GAMNG", "DISPO")


def order_intervals(afko: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """The days on which each order is in process, as intervals that neither overlap nor touch.

    An order runs from its actual start to its actual finish, both included, or to
    ``as_of`` if it has none yet or a later one.  Rows without a start, or that
    finish before they start, are never in process.
    """
    start, finish = parse_text_date("GSTRI"), parse_text_date("GLTRI")
    rows = afko.select(SYSTEM, "AUFNR", start.alias("first"), finish.alias("finish")).withColumn(
        "last", F.least("finish", as_of_date(as_of))
    )
    rows = rows.where("first <= last AND (finish IS NULL OR finish >= first)").select(SYSTEM, "AUFNR", "first", "last").distinct()
    order = Window.partitionBy(SYSTEM, "AUFNR").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (reached.isNull() | (F.col("first") > F.date_add(reached, 1))).cast("int")
    rows = rows.withColumn("apart", apart).withColumn("part", F.sum("apart").over(order))
    return rows.groupBy(SYSTEM, "AUFNR", "part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("part")


def work_in_process(afko: DataFrame, afpo: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Items and orders in process per plant and day.

    The items of an order are counted per plant first.  Each interval then adds
    them on its first day and takes them off after its last, and a running sum per
    plant gives the load; only days with a change are rows until the very end.
    """
    load = order_items(afpo).groupBy(SYSTEM, "AUFNR", "DWERK").agg(F.count("*").alias("n"))
    joined = order_intervals(afko, as_of).join(load, [SYSTEM, "AUFNR"])
    changes = F.explode(
        F.array(
            F.struct(F.col("first").alias("day"), F.col("n").alias("items"), F.lit(1).alias("orders")),
            F.struct(F.date_add("last", 1).alias("day"), (-F.col("n")).alias("items"), F.lit(-1).alias("orders")),
        )
    )
    per_day = joined.select(SYSTEM, "DWERK", changes.alias("c")).groupBy(SYSTEM, "DWERK", "c.day").agg(
        F.sum("c.items").alias("items"), F.sum("c.orders").alias("orders")
    )
    plant = Window.partitionBy(SYSTEM, "DWERK").orderBy("day")
    running = per_day.select(
        SYSTEM,
        "DWERK",
        "day",
        F.sum("items").over(plant).alias("n_items"),
        F.sum("orders").over(plant).alias("n_orders"),
        F.date_sub(F.lead("day").over(plant), 1).alias("until"),
    )
    days = F.explode(F.sequence("day", "until", F.expr("interval 1 day")))
    return running.where("n_items > 0").select(SYSTEM, "DWERK", days.alias("day"), "n_items", "n_orders")


def plan_as_of(afko: DataFrame, aufk: DataFrame, cdpos: DataFrame, moment: str = "2024-07-01") -> DataFrame:
    """Every order's plan as it stood at ``moment`` (00:00 UTC), and how many fields later changed.

    The current plan is taken back: of each field's changes since, the earliest
    tells what it was.  Orders created on or after that day are left out.
    """
    keys = [SYSTEM, "AUFNR"]
    current = first_per_key(
        afko.select(*keys, *PLAN_FIELDS, "extracted_at"),
        keys,
        [F.col("extracted_at").desc_nulls_last(), *ascending_nulls_last(PLAN_FIELDS)],
    )
    created = aufk.groupBy(*keys).agg(F.min(parse_text_date("ERDAT")).alias("created"))
    since = F.timestamp_seconds(F.unix_date(F.lit(moment).cast("date")).cast("long") * 86_400)
    later = cdpos.where((F.col("TABNAME") == "AFKO") & F.col("FNAME").isin(*PLAN_FIELDS) & (F.col("changed_at") >= since))
    earliest = first_per_key(
        later.select(SYSTEM, F.col("OBJECTID").alias("AUFNR"), "FNAME", "changed_at", "CHANGENR", "VALUE_OLD"),
        [*keys, "FNAME"],
        [F.col("changed_at"), F.col("CHANGENR"), F.col("VALUE_OLD").asc_nulls_last()],
    )
    old = earliest.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_undone"),
        *(F.max(F.when(F.col("FNAME") == f, F.struct("VALUE_OLD"))).alias(f"old_{f}") for f in PLAN_FIELDS),
    )
    joined = current.join(created, keys, "left").where(F.col("created").isNull() | (F.col("created") < F.lit(moment).cast("date")))

    def then(field: str, old_value: Column, now: Column) -> Column:
        return F.when(F.col(f"old_{field}").isNotNull(), old_value).otherwise(now).alias(field)

    quantity = F.col("old_GAMNG.VALUE_OLD")
    return joined.join(old, keys, "left").select(
        *keys,
        *(then(f, parse_text_date(f"old_{f}.VALUE_OLD"), parse_text_date(f)) for f in ("GLTRP", "GSTRP")),
        then("GAMNG", F.when(quantity.rlike(DECIMAL_TEXT), quantity.try_cast("double")), F.col("GAMNG")),
        then("DISPO", F.col("old_DISPO.VALUE_OLD"), F.col("DISPO")),
        F.coalesce("n_undone", F.lit(0)).alias("n_undone"),
    )


def delay_by_phase(process_order: DataFrame) -> DataFrame:
    """Average delay of delivered items per plant and month, split into four phases.

    Days are lost by replanning (basic against original finish), a late start,
    longer production than planned, and receipt after production.  The phases of an
    item with all six dates add up to its delay; only such items enter the averages.
    """
    days = {
        "replanning": "datediff(GLTRP, ZZGLTRP_ORIG)",
        "start": "datediff(GSTRI, GSTRP)",
        "production": "datediff(GLTRI, GSTRI) - datediff(GLTRP, GSTRP)",
        "receipt": "datediff(LTRMI, GLTRI)",
        "delay": "datediff(LTRMI, ZZGLTRP_ORIG)",
    }
    explained = "GLTRP IS NOT NULL AND GSTRP IS NOT NULL AND GSTRI IS NOT NULL AND GLTRI IS NOT NULL"
    items = process_order.where("actual_on_time_deviation IS NOT NULL")
    return items.groupBy(SYSTEM, "DWERK", F.trunc("LTRMI", "month").alias("month")).agg(
        F.count("*").alias("n_items"),
        F.expr(f"count_if({explained})").alias("n_explained"),
        *(F.expr(f"avg(IF({explained}, {d}, NULL))").alias(f"avg_{phase}") for phase, d in days.items()),
    )


def priced_quantities(afpo: DataFrame, local_material: DataFrame) -> DataFrame:
    """Finished items with the value of what was received, summed per material, plant, unit and month.

    ``n_items`` counts all delivered items in their latest extraction, ``n_valued``
    those with a value: received quantity times the material's standard or moving
    average price, whichever controls it, per price unit, in the same unit of measure
    and with a currency.  Quantities are summed before the join, so that a material
    that many items share is one row for each plant, unit and month.
    """
    items = latest_items(afpo).withColumn("LTRMI", parse_text_date("LTRMI")).where("LTRMI IS NOT NULL")
    known = F.col("WEMNG").isNotNull() & ~F.isnan("WEMNG")
    sums = items.groupBy(SYSTEM, "MATNR", "DWERK", F.upper("MEINS").alias("unit"), F.trunc("LTRMI", "month").alias("month")).agg(
        F.count("*").alias("n_items"), F.count_if(known).alias("n_known"), F.sum(F.when(known, F.col("WEMNG"))).alias("quantity")
    )
    price = F.when(F.col("VPRSV") == "S", F.col("STPRS")).when(F.col("VPRSV") == "V", F.col("VERPR"))
    usable = ~F.isnan(price) & (F.col("PEINH") > 0) & ~F.isnan("PEINH") & F.col("WAERS").isNotNull()
    prices = local_material.select(
        SYSTEM,
        "MATNR",
        F.col("WERKS").alias("DWERK"),
        "BUKRS",
        "WAERS",
        F.upper("MEINS").alias("price_unit"),
        F.when(usable, price / F.col("PEINH")).alias("price"),
    )
    joined = sums.join(prices, [SYSTEM, "MATNR", "DWERK"], "left")
    valued = (F.col("unit") == F.col("price_unit")) & F.col("price").isNotNull()
    return joined.select(
        SYSTEM, "BUKRS", "WAERS", "MATNR", "month", "n_items",
        F.when(valued, F.col("n_known")).otherwise(0).alias("n_valued"),
        F.when(valued, F.col("quantity") * F.col("price")).alias("value"),
    )


def production_value(afpo: DataFrame, local_material: DataFrame) -> DataFrame:
    """Value of finished production per company code, currency and month."""
    return priced_quantities(afpo, local_material).groupBy(SYSTEM, "BUKRS", "WAERS", "month").agg(
        F.sum("n_items").alias("n_items"), F.sum("n_valued").alias("n_valued"), F.sum("value").alias("production_value")
    )


def abc_classes(afpo: DataFrame, local_material: DataFrame) -> DataFrame:
    """Materials of each company code and currency with their share of production value and class.

    Class A are the materials before which, from the highest value down, less than
    80 % of the company's value lies, B those before which less than 95 % lies, C the
    rest and all without a value above 0.  Equal values share a class.  Running totals
    are taken within narrow bands of value and then over the bands, so that no task
    gets all materials of a company.
    """
    company, value = [SYSTEM, "BUKRS", "WAERS"], F.col("production_value")
    worth = priced_quantities(afpo, local_material).where("n_valued > 0").groupBy(*company, "MATNR").agg(F.sum("value").alias("production_value"))
    # Stored, as three steps below need it: each would shuffle all items again, and sums added up
    # in another order could put a material into a band that the totals don't have.
    worth = written(worth.withColumn("band", F.when(value > 0, F.floor(F.log2(value) * 8))), "material-worth")
    all_bands = Window.partitionBy(*company)
    higher_bands = all_bands.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = worth.where("band IS NOT NULL").groupBy(*company, "band").agg(F.sum("production_value").alias("held"))
    bands = bands.select(*company, "band", F.sum("held").over(all_bands).alias("total"), F.coalesce(F.sum("held").over(higher_bands), F.lit(0.0)).alias("above"))
    in_band = Window.partitionBy(*company, "band").orderBy(F.desc("production_value"))
    before = F.coalesce(F.sum("production_value").over(in_band.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = worth.where("band IS NOT NULL").withColumn("before", before)
    ranked = ranked.withColumn("before", F.min("before").over(in_band.rangeBetween(Window.currentRow, Window.currentRow)))
    higher = F.col("above") + F.col("before")
    ranked = ranked.join(bands, [*company, "band"]).select(
        *company, "MATNR", "production_value", (value / F.col("total")).alias("share"),
        F.when(higher < 0.8 * F.col("total"), "A").when(higher < 0.95 * F.col("total"), "B").otherwise("C").alias("abc_class"),
    )
    worthless = worth.where("band IS NULL").select(*company, "MATNR", "production_value", F.lit(0.0).alias("share"), F.lit("C").alias("abc_class"))
    return ranked.unionByName(worthless)
