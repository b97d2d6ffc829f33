"""Jobs without an exact SQL statement of their result, checked by their definitions."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from erpmeld.jobs import quality, reports
from tests.builders import extract
from tests.compare import duck_connection
from erpmeld.jobs.orders import PROCESS_ORDER_SQL


def test_preview_skips_unknown_columns(spark, sf001):
    rows = quality.preview(spark, sf001)
    assert rows.columns == ["AUFNR", "GSTRP", "GLTRP"]
    got = rows.collect()
    assert len(got) == 5
    afko = {tuple(r) for r in spark.read.parquet(f"{sf001}/afko.parquet").select("AUFNR", "GSTRP", "GLTRP").collect()}
    assert all(tuple(r) in afko for r in got)


def test_schema_parity_all_match(spark, sf001):
    rows = quality.schema_parity(spark, sf001).collect()
    counts = {}
    for r in rows:
        assert r.status == "match" and r.left_type == r.right_type
        counts[r.product] = counts.get(r.product, 0) + 1
    assert counts == {"local_material": 20, "process_order": 44}


def test_column_types_follow_stored_schema(spark, sf001):
    got = {(r.table_name, r.position): (r.column_name, r.data_type) for r in quality.column_types(spark, sf001).collect()}
    stored = pq.read_schema(f"{sf001}/mbew.parquet")
    for i, field in enumerate(stored):
        assert got[("mbew", i + 1)][0] == field.name
    assert got[("mbew", 8)] == ("VERPR", "double")
    assert got[("mbew", 13)] == ("extracted_at", "timestamp")


def _within_rank(sorted_values, value, target_rank, tolerance):
    lo = max(1, math.floor(target_rank - tolerance))
    hi = min(len(sorted_values), math.ceil(target_rank + tolerance))
    return value in sorted_values[lo - 1:hi]


def test_approx_deviation_quantiles_rank_error(spark, sf001):
    con = duck_connection(sf001)
    exact = {}
    for sys_, plant, dev in con.execute(
        f"SELECT SOURCE_SYSTEM_ERP, DWERK, actual_on_time_deviation FROM ({PROCESS_ORDER_SQL}) "
        "WHERE actual_on_time_deviation IS NOT NULL"
    ).fetchall():
        exact.setdefault((sys_, plant), []).append(dev)
    got = reports.approx_deviation_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.SOURCE_SYSTEM_ERP, r.DWERK)])
        n = len(values)
        assert r.n == n
        assert _within_rank(values, r.p50, math.ceil(0.5 * n), 0.01 * n + 1)
        assert _within_rank(values, r.p90, math.ceil(0.9 * n), 0.01 * n + 1)


def test_approx_distinct_materials_within_five_percent(spark, sf001):
    con = duck_connection(sf001)
    exact = {(s, d): (m, n) for s, d, m, n in con.execute(
        "SELECT SOURCE_SYSTEM_ERP, DWERK, count(DISTINCT MATNR), count(*) FROM afpo "
        "WHERE MATNR IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = reports.approx_distinct_materials(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        m, n = exact[(r.SOURCE_SYSTEM_ERP, r.DWERK)]
        assert r.n_rows == n
        assert abs(r.n_materials - m) <= 0.05 * m


def test_approx_profile_matches_exact_within_rank_error(spark, sf001):
    exact = {(r.SOURCE_SYSTEM_ERP, r.column_name): r for r in quality.profile(spark, sf001).collect()}
    approx = quality.approx_profile(spark, sf001).collect()
    assert len(approx) == len(exact)
    con = duck_connection(sf001)
    for r in approx:
        e = exact[(r.SOURCE_SYSTEM_ERP, r.column_name)]
        assert r.n == e.n and r.min == e.min and r.max == e.max
        assert math.isclose(r.mean, e.mean, rel_tol=1e-9) if e.mean is not None else r.mean is None
        if r.n == 0:
            continue
        column = r.column_name
        value = f"epoch_us({column})" if column.endswith("timestamp") else column
        values = sorted(v for (v,) in con.execute(
            f"SELECT CAST({value} AS DOUBLE) FROM ({PROCESS_ORDER_SQL}) WHERE SOURCE_SYSTEM_ERP = ? "
            f"AND {column} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))", [r.SOURCE_SYSTEM_ERP]).fetchall())
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, v, q * r.n, 0.01 * r.n + 1)


def test_output_audit_covers_every_product_and_check(spark, smallest, scratch):
    report = quality.output_audit(spark, smallest, output_root=scratch)
    checks = {(r.product, r.check) for r in report.select("product", "check").distinct().collect()}
    for product in ("local_material", "process_order"):
        for check in ("profile", "key_uniqueness", "missing_values", "column_types", "schema_parity"):
            assert (product, check) in checks
    types = report.where((F.col("check") == "column_types") & (F.col("product") == "process_order"))
    assert types.count() == 44
    parity = report.where(F.col("check") == "schema_parity").collect()
    # Files of a system hold every product column but the system, which is the folder name.
    assert len(parity) == 62 and all(r.detail.startswith("match") for r in parity)


def test_implied_types_rules(spark):
    rows = [{"SOURCE_SYSTEM_ERP": s, "MANDT": "100", "AUFNR": a, "OBJNR": o, "ERDAT": e, "ZZPRO_TEXT": z}
            for s, a, o, e, z in [
                ("ERP_A", "001", "-12", "2024-01-01", None),
                ("ERP_A", "002", "3.5", "2024-02-01", None),
                ("ERP_B", "003", "7", "00000000", ""),
                ("ERP_B", "004", "8", "2024-02-30", ""),
            ]]
    from erpmeld.plans.audits import input_drift

    got = {r.column_name: (r.left_type, r.right_type, r.status)
           for r in input_drift({"aufk": extract(spark, "aufk", rows)}).collect()}
    assert got["AUFNR"] == ("integer", "integer", "match")
    assert got["OBJNR"] == ("double", "integer", "type_mismatch")
    assert got["ERDAT"] == ("date", "string", "type_mismatch")
    assert got["ZZPRO_TEXT"] == (None, None, "absent")
    assert got["extracted_at"] == ("timestamp", "timestamp", "match")


def test_empty_table_still_lists_its_columns_as_absent(spark):
    from erpmeld.plans.audits import input_drift

    empty = extract(spark, "t001", [])
    rows = input_drift({"t001": empty}).collect()
    assert len(rows) == 5 and {r.status for r in rows} == {"absent"}
