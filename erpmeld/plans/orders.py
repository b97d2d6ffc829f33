"""Process order product: one row per production order item.

Steps, each a lazy DataFrame function:

* ``order_headers``      AFKO with parsed dates and month-start planning dates
* ``order_items``        AFPO, one survivor per (system, order, item)
* ``order_master``       AUFK with parsed dates
* ``order_materials``    live MARA rows with weight and material type
* ``items_with_materials``  surviving items with their material's attributes
* ``integrate_orders``   headers -> items -> master (left joins)
* ``delivery_measures``  keys, on-time flag, deviation, bucket, MTO/MTS, timestamps

Partitioning: items look their material up first, while their rows are
narrow, and are then hash-partitioned on (system, order) once; the survivor
window and the two order-keyed joins reuse that partitioning, so the wide
joined rows never cross the network.  One material can hold a large share of
all items, so the material join relies on a broadcast of the material side
when its size allows it and on adaptive skew-join splitting of the hot
partition otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.columns import (
    AFKO_DATES,
    AUFK_DATES,
    CHANGE_COLUMNS_SCHEMA,
    ORDER_HEADER_SCHEMA,
    ORDER_INTEGRATION_SCHEMA,
    ORDER_ITEM_SCHEMA,
    ORDER_MASTER_SCHEMA,
    PROCESS_ORDER_SCHEMA,
    SYSTEM,
    names,
)
from erpmeld.functions.dates import (
    DEFAULT_AS_OF,
    month_start,
    utc_midnight,
    with_parsed_dates,
)
from erpmeld.functions.delivery import (
    delivery_bucket,
    delivery_deviation,
    make_to_order_flag,
    on_time_flag,
)
from erpmeld.functions.keys import inter_key, intra_key
from erpmeld.functions.predicates import has_live_old_number, not_deleted
from erpmeld.operators.dedup import ascending_nulls_last, first_per_key

# Tie-breakers among item rows sharing (system, order, item), in this order.
ITEM_TIES = ["DWERK", "MATNR", "MEINS", "KDAUF", "KDPOS", "LTRMI"]


def order_headers(afko: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Order headers, every row kept, with the nine dates parsed.

    ``start_date`` is the first of GSTRP's month and ``finish_date`` the
    first of GSTRS's month; a missing date falls back to the month of
    ``as_of``.
    """
    base = with_parsed_dates(
        afko.select(*[c for c in names(ORDER_HEADER_SCHEMA) if c not in ("start_date", "finish_date")]),
        AFKO_DATES,
    )
    return base.withColumns(
        {"start_date": month_start("GSTRP", as_of), "finish_date": month_start("GSTRS", as_of)}
    )


def order_items(afpo: DataFrame) -> DataFrame:
    """One item row per (system, order, item): the smallest by
    (DWERK, MATNR, MEINS, KDAUF, KDPOS, LTRMI), nulls last, LTRMI as a date."""
    items = with_parsed_dates(afpo.select(*names(ORDER_ITEM_SCHEMA)), ["LTRMI"])
    # Partition by the join key (system, order): it also satisfies the
    # survivor window on (system, order, item), so one shuffle serves both.
    items = items.repartition(SYSTEM, "AUFNR")
    return first_per_key(items, [SYSTEM, "AUFNR", "POSNR"], ascending_nulls_last(ITEM_TIES))


def items_with_materials(afpo: DataFrame, materials: DataFrame) -> DataFrame:
    """The rows of ``order_items``, left-joined to ``materials``.

    The lookup comes before the survivors are chosen, so repeated material rows
    have multiplied an item by then; all copies of the surviving row are kept.
    """
    items = with_parsed_dates(afpo.select(*names(ORDER_ITEM_SCHEMA)), ["LTRMI"])
    found = items.withColumn("item_row", F.monotonically_increasing_id()).join(materials, [SYSTEM, "MATNR"], "left")
    survivors = Window.partitionBy(SYSTEM, "AUFNR", "POSNR").orderBy(*ascending_nulls_last(ITEM_TIES), "item_row")
    ranked = found.repartition(SYSTEM, "AUFNR").withColumn("item_rank", F.rank().over(survivors))
    return ranked.where("item_rank = 1").drop("item_row", "item_rank")


def order_master(aufk: DataFrame) -> DataFrame:
    """Order master rows, repeats kept, with creation and original finish dates parsed."""
    return with_parsed_dates(aufk.select(*names(ORDER_MASTER_SCHEMA)), AUFK_DATES)


def order_materials(mara: DataFrame, global_number_col: str = "ZZMDGM") -> DataFrame:
    """Live materials for orders: the old number is no retirement marker and
    the deletion flag is null (a blank flag counts as deleted here)."""
    return mara.where(has_live_old_number("BISMT") & not_deleted("LVORM")).select(
        SYSTEM,
        "MATNR",
        F.col(global_number_col).alias("global_material_number"),
        "NTGEW",
        "MTART",
    )


def _change_columns(df: DataFrame) -> list[str]:
    return [c for c in names(CHANGE_COLUMNS_SCHEMA) if c in df.columns]


def integrate_orders(headers: DataFrame, items: DataFrame, master: DataFrame) -> DataFrame:
    """Headers left-joined to items (with their material's attributes) and master data.

    A header without items keeps one row; repeated matches multiply rows.
    ``finish_date`` becomes the original finish date, else the basic finish
    date, not truncated.  Change columns of ``master`` are kept.
    """
    # Headers drive the joins; hash-partitioning them on (system, order) is
    # the shuffle a sort-merge join needs anyway, and spreads the probe side
    # of broadcast joins over all tasks when the lookups are small.
    joined = (
        headers.repartition(SYSTEM, "AUFNR")
        .join(items, [SYSTEM, "AUFNR"], "left")
        .join(master, [SYSTEM, "AUFNR"], "left")
    )
    joined = joined.withColumn("finish_date", F.coalesce("ZZGLTRP_ORIG", "GLTRP"))
    return joined.select(*names(ORDER_INTEGRATION_SCHEMA), *_change_columns(joined))


def delivery_measures(integrated: DataFrame, corrected_labels: bool = False) -> DataFrame:
    """Add keys and delivery measures in one projection.

    The deviation compares the original finish date with the actual
    delivery date; without an original date the measures are unknown.
    """
    deviation = delivery_deviation("ZZGLTRP_ORIG", "LTRMI")
    measured = integrated.withColumns(
        {
            "primary_key_intra": intra_key("AUFNR", "POSNR", "DWERK"),
            "primary_key_inter": inter_key(SYSTEM, "AUFNR", "POSNR", "DWERK"),
            "on_time_flag": on_time_flag(deviation),
            "actual_on_time_deviation": deviation,
            "late_delivery_bucket": delivery_bucket(deviation, corrected_labels),
            "mto_vs_mts_flag": make_to_order_flag("KDAUF"),
            "order_finish_timestamp": utc_midnight("LTRMI"),
            "order_start_timestamp": utc_midnight("GSTRI"),
        }
    )
    return measured.select(*names(PROCESS_ORDER_SCHEMA), *_change_columns(measured))


def build_order_integration(
    tables: dict[str, DataFrame],
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    global_number_col: str = "ZZMDGM",
    changes: DataFrame | None = None,
) -> DataFrame:
    """Joined order rows with the final finish date, from raw extracts; see ``attach_changes`` for ``changes``."""
    master = order_master(tables["aufk"])
    return integrate_orders(
        order_headers(tables["afko"], as_of=as_of),
        items_with_materials(tables["afpo"], order_materials(tables["mara"], global_number_col=global_number_col)),
        master if changes is None else attach_changes(master, changes),
    )


def build_process_order(
    tables: dict[str, DataFrame],
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    corrected_labels: bool = False,
    global_number_col: str = "ZZMDGM",
    changes: DataFrame | None = None,
) -> DataFrame:
    """The process order product from AFKO, AFPO, AUFK and MARA (all systems, kept apart).

    With ``changes`` (CDPOS), each row is joined to the change document items of
    its order.  They are attached to the order master, which holds the object
    number, so that the wide product rows need no shuffle by it.
    """
    integrated = build_order_integration(tables, as_of=as_of, global_number_col=global_number_col, changes=changes)
    return delivery_measures(integrated, corrected_labels=corrected_labels)


def attach_changes(rows: DataFrame, cdpos: DataFrame) -> DataFrame:
    """Each order row (of the master or the product) joined to the change document items of its order.

    Matches on system and object number as given; k matching change rows
    (repeats counted) give k rows, none gives one row with null change
    columns.  Keys repeat by design.
    """
    changes = cdpos.select(SYSTEM, "OBJNR", *names(CHANGE_COLUMNS_SCHEMA))
    joined = rows.join(changes, [SYSTEM, "OBJNR"], "left")
    return joined.select(*rows.columns, *names(CHANGE_COLUMNS_SCHEMA))
