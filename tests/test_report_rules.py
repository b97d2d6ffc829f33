"""Report rules on hand-made rows (all codes and values made up)."""

from __future__ import annotations

import datetime as dt

from erpmeld.plans import changes, reports
from tests.builders import extract

UTC = dt.timezone.utc


def _change(objectid, changenr, at, extracted, old=None, new=None, fname="GLTRP"):
    return {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "OBJECTCLAS": "ORDER", "OBJECTID": objectid,
            "CHANGENR": changenr, "TABNAME": "AFKO", "FNAME": fname, "CHNGIND": "U", "OBJNR": f"OR{objectid}",
            "VALUE_OLD": old, "VALUE_NEW": new, "changed_at": at, "extracted_at": extracted}


def test_late_means_more_than_thirty_days(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        _change("O1", "1", at, at + dt.timedelta(days=30)),
        _change("O1", "2", at, at + dt.timedelta(days=30, microseconds=1)),
        _change("O1", "3", at, at + dt.timedelta(days=1)),
    ]
    cdpos = extract(spark, "cdpos", rows)
    afpo = extract(spark, "afpo", [])
    got = changes.late_arrival_report(afpo, cdpos).collect()
    assert len(got) == 1
    row = got[0]
    assert row.n_rows == 3 and row.n_late == 1 and row.max_delay_days == 30
    assert row.month == dt.date(2024, 1, 1)


def test_finish_date_changes_first_old_and_last_new(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 5, 5)]
    rows = [
        _change("O1", "1", t[0], t[0], old="2024-02-01", new="2024-02-10"),
        _change("O1", "2", t[1], t[1], old="2024-02-10", new="2024-02-20"),
        _change("O1", "3", t[2], t[2], old="2024-02-20", new="2024-02-15"),
        _change("O1", "3", t[2], t[2], old="2024-02-20", new="2024-02-15"),  # an exact repeat
        _change("O1", "4", t[2], t[2], old="x", new="y", fname="DISPO"),
    ]
    got = changes.finish_date_changes(extract(spark, "cdpos", rows)).collect()
    assert len(got) == 1
    row = got[0]
    assert row.n_changes == 3
    assert row.first_gltrp == dt.date(2024, 2, 1) and row.last_gltrp == dt.date(2024, 2, 15)
    assert row.net_shift_days == 14


def test_plant_conflicts_compare_null_safely(spark):
    rows = [
        {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "WERKS": "1000", "BWKEY": "1000", "NAME1": None},
        {"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "WERKS": "1000", "BWKEY": "1000", "NAME1": None},
        {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "WERKS": "1001", "BWKEY": "1001", "NAME1": "Plant "},
        {"SOURCE_SYSTEM_ERP": "ERP_B", "MANDT": "200", "WERKS": "1001", "BWKEY": "1000", "NAME1": "Plant"},
        {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "WERKS": "1002", "BWKEY": "1002", "NAME1": "Only A"},
    ]
    got = {r.WERKS: r for r in reports.cross_system_plant_conflicts(extract(spark, "t001w", rows)).collect()}
    assert set(got) == {"1000", "1001"}
    assert got["1000"].same_name is True and got["1000"].same_area is True
    assert got["1001"].same_name is False and got["1001"].same_area is False


def _orders(spark, items):
    from erpmeld.plans.orders import build_process_order
    from tests.builders import tables

    headers = sorted({i["AUFNR"] for i in items})
    t = tables(
        spark,
        afko=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "AUFNR": a, "GLTRP": "2024-11-30"} for a in headers],
        afpo=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "POSNR": "0001", "DWERK": "W1", **i} for i in items],
        aufk=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "AUFNR": a, "OBJNR": f"OR{a}",
               "ZZGLTRP_ORIG": {"O1": "2024-12-01", "O2": "2024-11-30"}.get(a)} for a in headers],
    )
    return build_process_order(t, as_of="2024-12-01")


def test_item_due_on_the_as_of_date_is_not_overdue(spark):
    product = _orders(spark, [{"AUFNR": "O1"}, {"AUFNR": "O2"}])
    got = reports.overdue_open_items(product, as_of="2024-12-01").collect()
    assert len(got) == 1
    assert got[0].n_overdue == 1 and got[0].max_days_overdue == 1


def test_blank_sales_orders_are_left_out_but_count_as_make_to_order(spark):
    product = _orders(spark, [{"AUFNR": "O1", "KDAUF": "  ", "LTRMI": "2024-11-29"},
                              {"AUFNR": "O2", "KDAUF": "S1", "LTRMI": "2024-11-29"}])
    got = reports.sales_order_delivery(product).collect()
    assert [(r.KDAUF, r.n_items, r.n_known, r.all_on_time) for r in got] == [("S1", 1, 1, True)]
    share = reports.mto_share_by_plant(product).collect()[0]
    assert share.n_mto == 2 and share.mto_share == 1.0
