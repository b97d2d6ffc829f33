"""Production reports on hand-made rows (all codes and values made up)."""

from __future__ import annotations

import datetime as dt

from erpmeld.plans import production
from erpmeld.plans.materials import global_material_master
from tests.builders import extract

A = {"SOURCE_SYSTEM_ERP": "A", "MANDT": "100"}
UTC = dt.timezone.utc


def test_overlapping_and_touching_intervals_count_once(spark):
    afko = [
        {**A, "AUFNR": "1", "GSTRI": "2024-11-01", "GLTRI": "2024-11-03"},
        {**A, "AUFNR": "1", "GSTRI": "2024-11-02", "GLTRI": "2024-11-02"},
        {**A, "AUFNR": "1", "GSTRI": "2024-11-04", "GLTRI": "2024-11-04"},
        {**A, "AUFNR": "1", "GSTRI": "2024-11-30"},
        {**A, "AUFNR": "2", "GSTRI": "2024-11-03", "GLTRI": "2025-01-01"},
        {**A, "AUFNR": "2", "GSTRI": "2024-10-03", "GLTRI": "2024-10-02"},
        {**A, "AUFNR": "3", "GSTRI": "2024-12-02"},
    ]
    afpo = [{**A, "AUFNR": o, "POSNR": p, "DWERK": w} for o, p, w in (("1", "1", "W"), ("1", "2", "W"), ("1", "3", None), ("2", "1", "W"), ("3", "1", "W"))]
    orders, items = extract(spark, "afko", afko), extract(spark, "afpo", afpo)
    intervals = {(r.AUFNR, str(r["first"]), str(r["last"])) for r in production.order_intervals(orders, "2024-12-01").collect()}
    assert intervals == {("1", "2024-11-01", "2024-11-04"), ("1", "2024-11-30", "2024-12-01"), ("2", "2024-11-03", "2024-12-01")}
    got = {(r.DWERK, str(r.day)): (r.n_items, r.n_orders) for r in production.work_in_process(orders, items, "2024-12-01").collect()}
    assert len(got) == 31 + 6
    assert got["W", "2024-11-02"] == (2, 1) and got["W", "2024-11-03"] == (3, 2) and got["W", "2024-11-05"] == (1, 1)
    assert got["W", "2024-12-01"] == (3, 2) and got[None, "2024-12-01"] == (1, 1) and (None, "2024-11-05") not in got


def test_plans_are_taken_back_to_the_earliest_later_change(spark):
    day = [dt.datetime(2024, 7, d, tzinfo=UTC) for d in range(1, 5)]

    def change(order, field, at, number, old):
        return {**A, "OBJECTID": order, "TABNAME": "AFKO", "FNAME": field, "changed_at": at, "CHANGENR": number, "VALUE_OLD": old}

    afko = [
        {**A, "AUFNR": "1", "GLTRP": "2024-09-09", "GSTRP": "bad", "GAMNG": 5.0, "DISPO": "new", "extracted_at": day[1]},
        {**A, "AUFNR": "1", "GLTRP": "2024-01-01", "GAMNG": 1.0, "extracted_at": day[0]},
        {**A, "AUFNR": "2", "GLTRP": "2024-08-08", "extracted_at": day[0]},
        {**A, "AUFNR": "3", "extracted_at": day[0]},
    ]
    aufk = [{**A, "AUFNR": "1", "ERDAT": "2024-06-30"}, {**A, "AUFNR": "3", "ERDAT": "2024-07-01"}]
    cdpos = [
        change("1", "GLTRP", day[0], "8", "2024-05-05"),
        change("1", "GLTRP", day[0], "9", "2024-04-04"),
        change("1", "GLTRP", day[0] - dt.timedelta(microseconds=1), "1", "2024-03-03"),
        change("1", "DISPO", day[2], "1", None),
        change("1", "DISPO", day[3], "1", "later"),
        change("1", "GAMNG", day[2], "1", "many"),
        change("1", "FEVOR", day[2], "1", "x"),
    ]
    tables = (extract(spark, t, rows) for t, rows in (("afko", afko), ("aufk", aufk), ("cdpos", cdpos)))
    got = {r.AUFNR: tuple(r)[2:] for r in production.plan_as_of(*tables, moment="2024-07-01").collect()}
    assert got == {
        "1": (dt.date(2024, 5, 5), None, None, None, 3),
        "2": (dt.date(2024, 8, 8), None, None, None, 0),
    }


def test_value_needs_price_unit_and_currency(spark):
    product = "SOURCE_SYSTEM_ERP string, MATNR string, WERKS string, BUKRS string, WAERS string, MEINS string, VPRSV string, STPRS double, VERPR double, PEINH double"
    nan = float("nan")
    materials = spark.createDataFrame(
        [
            ("A", "1", "W", "C", "EUR", "kg", "S", 20.0, 7.0, 10.0),
            ("A", "2", "W", "C", "EUR", "KG", "V", 20.0, nan, 10.0),
            ("A", "3", "W", "C", "EUR", "KG", "V", 20.0, 7.0, 0.0),
            ("A", "4", "W", "C", None, "KG", "V", 20.0, 7.0, 1.0),
        ],
        product,
    )

    def item(position, material, quantity, unit="KG", delivered="2024-02-03"):
        at = dt.datetime(2024, 3, 1, tzinfo=UTC)
        return {**A, "AUFNR": "1", "POSNR": position, "MATNR": material, "DWERK": "W", "MEINS": unit, "WEMNG": quantity, "LTRMI": delivered, "extracted_at": at}

    afpo = [item("1", "1", 3.0), item("2", "1", nan), item("3", "1", 4.0, "ST"), item("4", "2", 1.0), item("5", "3", 1.0),
            item("6", "4", 1.0), item("7", None, 1.0), item("8", "1", 1.0, delivered=None), item("9", "1", 5.0, "Kg")]
    got = {(r.BUKRS, r.WAERS): tuple(r)[3:] for r in production.production_value(extract(spark, "afpo", afpo), materials).collect()}
    month = dt.date(2024, 2, 1)
    assert got == {("C", "EUR"): (month, 6, 2, 16.0), ("C", None): (month, 1, 0, None), (None, None): (month, 1, 0, None)}


def test_equal_values_share_a_class(spark):
    product = "SOURCE_SYSTEM_ERP string, MATNR string, WERKS string, BUKRS string, WAERS string, MEINS string, VPRSV string, STPRS double, VERPR double, PEINH double"
    worth = {"a": 50.0, "b": 29.0, "c": 8.0, "d": 8.0, "e": 4.0, "f": 1.0, "g": 0.0, "h": -3.0}
    materials = spark.createDataFrame([("A", m, "W", "C", "EUR", "KG", "S", abs(v), None, 1.0) for m, v in worth.items()], product)
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    afpo = [
        {**A, "AUFNR": "1", "POSNR": m, "MATNR": m, "DWERK": "W", "MEINS": "KG", "WEMNG": -1.0 if v < 0 else 1.0, "LTRMI": "2024-02-03", "extracted_at": at}
        for m, v in worth.items()
    ]
    got = {r.MATNR: (r.production_value, r.share, r.abc_class) for r in production.abc_classes(extract(spark, "afpo", afpo), materials).collect()}
    classes = {"a": "A", "b": "A", "c": "A", "d": "A", "e": "C", "f": "C", "g": "C", "h": "C"}
    assert got == {m: (v, max(v, 0.0) / 100, classes[m]) for m, v in worth.items()}


def test_items_are_valued_once_for_all_classes(spark, capsys):
    product = "SOURCE_SYSTEM_ERP string, MATNR string, WERKS string, BUKRS string, WAERS string, MEINS string, VPRSV string, STPRS double, VERPR double, PEINH double"
    materials = spark.createDataFrame([("A", m, "W", "C", "EUR", "KG", "S", 2.0, None, 1.0) for m in ("a", "b", None)], product)
    item = {**A, "AUFNR": "1", "DWERK": "W", "MEINS": "KG", "LTRMI": "2024-02-03", "extracted_at": dt.datetime(2024, 3, 1, tzinfo=UTC)}
    rows = [("1", "a", 3.0), ("1", "a", 3.0), ("2", "b", 0.0), ("3", None, 5.0), (None, "a", 1.0)]  # an item twice, one without material, one without number
    afpo = extract(spark, "afpo", [{**item, "POSNR": p, "MATNR": m, "WEMNG": q} for p, m, q in rows])
    classes = production.abc_classes(afpo, materials)
    classes.explain()
    assert "ExistingRDD" not in capsys.readouterr().out  # neither items nor materials are read again
    got = {(r.MATNR, r.production_value, r.share, r.abc_class) for r in classes.collect()}
    assert got == {("a", 8.0, 1.0, "A"), ("b", 0.0, 0.0, "C")}
    empty = production.abc_classes(extract(spark, "afpo", []), materials)
    assert empty.columns == classes.columns and empty.count() == 0


def test_master_takes_the_first_system_and_names_conflicts(spark):
    def row(system, number, weight, unit="KG", **more):
        return {"SOURCE_SYSTEM_ERP": system, "MANDT": "1", "MATNR": "m", "ZZMDGM": number, "NTGEW": weight, "GEWEI": unit, **more}

    mara = extract(spark, "mara", [
        row("B", "G1", 0.501, MTART="ROH", MEINS="kg"),
        row("A", "G1", 500.0, "G", MEINS="KG", MATKL="2"),
        row("A", "G1", float("nan"), MATKL="1"),
        row("A", "G2", 1.0),
        row("B", "G2", 1.0011),
        row("B", "G3", 9.0, "LB", LVORM=" "),
        row("B", "G4", 9.0, LVORM="X"),
    ])
    got = {r.global_material_number: tuple(r)[1:] for r in global_material_master(mara).collect()}
    assert got == {
        "G1": (2, "ROH", "1", "KG", 0.5, "MATKL"),
        "G2": (2, None, None, None, 1.0, "net_weight_kg"),
        "G3": (1, None, None, None, None, ""),
    }
