"""Rules of the process order product, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from erpmeld.functions.dates import month_start, parse_text_date
from erpmeld.plans import orders
from erpmeld.plans.audits import empty_columns, order_profile
from tests.builders import extract, tables

A = "ERP_A"
D = dt.date


def test_text_dates_only_real_iso_dates(spark):
    values = ["2024-02-29", "2023-02-29", "00000000", "", "20230115", "2023-6-5", " 2023-01-01",
              "2022-13-01", "+10000-01-17", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_text_date("s").alias("d")).collect()]
    assert got == [D(2024, 2, 29)] + [None] * 9


def test_month_start_falls_back_to_as_of_month(spark):
    df = spark.createDataFrame([(D(2024, 2, 29),), (None,)], "d date")
    got = [r.m for r in df.select(month_start("d", "2024-12-15").alias("m")).collect()]
    assert got == [D(2024, 2, 1), D(2024, 12, 1)]


def _order(aufnr, **dates):
    return {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "AUFNR": aufnr, **dates}


def _item(aufnr, posnr="0001", **extra):
    return {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "AUFNR": aufnr, "POSNR": posnr, "DWERK": "W1",
            "MATNR": "M1", **extra}


def _master(aufnr, **extra):
    return {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "AUFNR": aufnr, "OBJNR": f"OR{aufnr}", **extra}


def test_delivery_measures_and_labels(spark):
    t = tables(
        spark,
        afko=[_order(f"O{i}") for i in range(3)],
        afpo=[_item(f"O{i}", LTRMI=d) for i, d in enumerate(["2024-01-07", "2024-01-10", "2024-01-13"])],
        aufk=[_master(f"O{i}", ZZGLTRP_ORIG="2024-01-10") for i in range(3)],
    )
    default = {r.AUFNR: r for r in orders.build_process_order(t).collect()}
    assert (default["O0"].on_time_flag, default["O0"].actual_on_time_deviation,
            default["O0"].late_delivery_bucket) == (1, 3, "LATE DELIVERY")
    assert (default["O1"].on_time_flag, default["O1"].actual_on_time_deviation,
            default["O1"].late_delivery_bucket) == (1, 0, "ON-TIME DELIVERY")
    assert (default["O2"].on_time_flag, default["O2"].actual_on_time_deviation,
            default["O2"].late_delivery_bucket) == (0, -3, "EARLY DELIVERY")
    fixed = {r.AUFNR: r for r in orders.build_process_order(t, corrected_labels=True).collect()}
    assert fixed["O0"].late_delivery_bucket == "EARLY DELIVERY"
    assert fixed["O2"].late_delivery_bucket == "LATE DELIVERY"
    assert fixed["O2"].on_time_flag == 0


def test_finish_date_falls_back_to_basic_finish_without_original(spark):
    t = tables(spark, afko=[_order("O1", GLTRP="2024-03-17")], afpo=[_item("O1", LTRMI="2024-03-20")],
               aufk=[_master("O1")])
    row = orders.build_process_order(t).collect()[0]
    assert row.finish_date == D(2024, 3, 17)
    assert row.on_time_flag is None and row.late_delivery_bucket == "UNKNOWN"


def test_header_without_items_keeps_one_row(spark):
    t = tables(spark, afko=[_order("O1")], aufk=[_master("O1")])
    rows = orders.build_process_order(t).collect()
    assert len(rows) == 1
    assert rows[0].primary_key_intra == "O1" and rows[0].mto_vs_mts_flag == "MTS"


def test_blank_sales_order_counts_as_make_to_order(spark):
    t = tables(spark, afko=[_order("O1"), _order("O2")],
               afpo=[_item("O1", KDAUF=" "), _item("O2", KDAUF=None)])
    flags = {r.AUFNR: r.mto_vs_mts_flag for r in orders.build_process_order(t).collect()}
    assert flags == {"O1": "MTO", "O2": "MTS"}


def test_item_survivor_is_independent_of_order(spark):
    rows = [_item("O1", DWERK="W2", MATNR="M9"), _item("O1", DWERK="W1", MATNR="M8"),
            _item("O1", DWERK=None, MATNR="M0")]
    a = orders.order_items(extract(spark, "afpo", rows)).collect()
    b = orders.order_items(extract(spark, "afpo", rows[::-1]).repartition(3)).collect()
    assert a == b and a[0].DWERK == "W1"


def test_repeated_materials_multiply_only_the_surviving_item(spark):
    material = {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "MATNR": "M1"}
    t = tables(
        spark, afko=[_order("O1")], aufk=[_master("O1")],
        afpo=[_item("O1", MATNR="M1"), _item("O1", MATNR="M1"), _item("O1", MATNR="M2")],
        mara=[{**material, "MTART": k} for k in ("FERT", "HALB", "HALB")],
    )
    rows = orders.build_process_order(t).collect()
    assert sorted((r.MATNR, r.MTART) for r in rows) == [("M1", "FERT"), ("M1", "HALB"), ("M1", "HALB")]


def test_changes_multiply_rows(spark):
    t = tables(
        spark, afko=[_order("O1")], afpo=[_item("O1")], aufk=[_master("O1")],
        cdpos=[{"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "OBJNR": "ORO1", "CHANGENR": c, "FNAME": "GLTRP"}
               for c in ("1", "2")],
    )
    rows = orders.attach_changes(orders.build_process_order(t), t["cdpos"]).collect()
    assert sorted(r.CHANGENR for r in rows) == ["1", "2"]
    assert len({r.primary_key_inter for r in rows}) == 1


def test_system_b_blank_dates_read_as_null(spark):
    t = tables(spark, afko=[{**_order("O1", GLTRP="00000000", GSTRP=""), "SOURCE_SYSTEM_ERP": "ERP_B"}])
    row = orders.build_process_order(t, as_of="2024-12-01").collect()[0]
    assert row.GLTRP is None and row.GSTRP is None and row.start_date == D(2024, 12, 1)


def test_timestamps_are_utc_midnight_in_any_session_zone(spark):
    t = tables(spark, afko=[_order("O1", GSTRI="2024-05-02")], afpo=[_item("O1", LTRMI="2024-05-03")])
    product = orders.build_process_order(t)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = product.select(F.unix_micros("order_finish_timestamp").alias("f"),
                             F.unix_micros("order_start_timestamp").alias("s")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    day = 86_400_000_000
    assert row.f % day == 0 and row.s % day == 0


# Seven orders with few columns filled, made up for this test.  Item weights in
# order: 2, 4, 4, 6, 8, 8, 10; five deliveries, on average on January 6.
SPARSE_ORDERS = [
    ("A1", "M-2", 2.0, "2020-01-01"),
    ("A2", "M-4", 4.0, "2020-01-14"),
    ("A3", "M-4", 4.0, None),
    ("A4", "M-6", 6.0, "2020-01-03"),
    ("A5", "M-8", 8.0, "2020-01-07"),
    ("A6", "M-8", 8.0, None),
    ("A7", "M-10", 10.0, "2020-01-05"),
]


def test_seven_sparse_orders(spark):
    weights = {m: w for _, m, w, _ in SPARSE_ORDERS}
    t = tables(
        spark,
        afko=[{"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "AUFNR": o, "AUFPL": f"R{o}"} for o, *_ in SPARSE_ORDERS],
        afpo=[{"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "AUFNR": o, "POSNR": "0001", "DWERK": "1000",
               "MATNR": m, "MEINS": "EA", "KDPOS": "000000", "LTRMI": d} for o, m, _, d in SPARSE_ORDERS],
        aufk=[{"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "AUFNR": o, "OBJNR": f"OR{o}", "ERDAT": "2019-12-01",
               "ERNAM": "U1", "AUART": "PP01"} for o, *_ in SPARSE_ORDERS],
        mara=[{"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "MATNR": m, "ZZMDGM": m, "NTGEW": w, "MTART": "FERT"}
              for m, w in weights.items()],
    )
    product = orders.build_process_order(t, as_of="2024-12-01")
    rows = product.collect()
    assert len(rows) == 7 and len({r.primary_key_inter for r in rows}) == 7
    assert {r.late_delivery_bucket for r in rows} == {"UNKNOWN"}
    assert {r.mto_vs_mts_flag for r in rows} == {"MTS"}
    assert {r.start_date for r in rows} == {D(2024, 12, 1)}
    stats = {r.column_name: r for r in order_profile(product).collect()}
    w = stats["NTGEW"]
    assert abs(w.mean - 6) < 1e-9 and abs(w.stddev - 8**0.5) < 1e-9
    assert (w.p25, w.p50, w.p75) == (4, 6, 8)
    f = stats["order_finish_timestamp"]
    assert f.n == 5
    mean = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=f.mean)
    assert mean == dt.datetime(2020, 1, 6)
    assert dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=f.p50) == dt.datetime(2020, 1, 5)
    empty = {r.column_name for r in empty_columns(product).collect()}
    assert empty == {"GLTRP", "GSTRP", "FTRMS", "GLTRS", "GSTRS", "GSTRI", "GETRI", "GLTRI", "FTRMI", "FTRMP",
                     "DISPO", "FEVOR", "PLGRP", "FHORI", "finish_date", "KDAUF", "ZZGLTRP_ORIG", "ZZPRO_TEXT",
                     "on_time_flag", "actual_on_time_deviation", "order_start_timestamp"}
