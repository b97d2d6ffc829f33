"""CSV deliveries of several systems. All codes, texts and broken values are made up for the tests."""

from __future__ import annotations

import os
import re
from erpmeld.plans import audits
from erpmeld.plans.orders import build_process_order
from erpmeld.sources.extracts import read_csv_extract, read_stored


def _file(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_csv_parts_with_other_columns_keep_their_values(spark, scratch):
    _file(f"{scratch}/t/a.csv", "WERKS,NAME1\n1000,North\n")
    _file(f"{scratch}/t/b.csv", "NAME1,LAND1,WERKS\nSouth,DE,2000\n")
    declared = spark.createDataFrame([], "WERKS string, NAME1 string, LAND1 string").schema
    got = {tuple(r) for r in read_csv_extract(spark, f"{scratch}/t", declared).collect()}
    assert got == {("1000", "North", None), ("2000", "South", "DE")}


def test_audit_sees_columns_that_only_some_files_have(spark, scratch):
    spark.createDataFrame([("ERP_A", "1", 1.5)], "SOURCE_SYSTEM_ERP string, a string, n double").write.parquet(f"{scratch}/t/x")
    spark.createDataFrame([("ERP_B", "b")], "SOURCE_SYSTEM_ERP string, b string").write.parquet(f"{scratch}/t/y")
    read = spark.read.option("recursiveFileLookup", True)
    assert read.parquet(f"{scratch}/t").columns != ["SOURCE_SYSTEM_ERP", "a", "n", "b"]
    rows = read_stored(spark, f"{scratch}/t/*")
    drift = {r.column_name: (r.left_type, r.right_type, r.status) for r in audits.input_drift({"t": rows}).collect()}
    assert drift["a"] == ("integer", None, "left_only") and drift["b"] == (None, "string", "right_only")


def test_conflicting_types_are_read_as_text(spark, scratch):
    spark.createDataFrame([("A", 1.5)], "s string, n double").write.parquet(f"{scratch}/t/x")
    spark.createDataFrame([("B", "2,5", "z")], "s string, n string, m string").write.parquet(f"{scratch}/t/y")
    got = {tuple(r) for r in read_stored(spark, f"{scratch}/t/*").select("s", "n", "m").collect()}
    assert got == {("A", "1.5", None), ("B", "2,5", "z")}


def test_command_line_splits_lists_of_columns(spark, smallest, scratch):
    from erpmeld.cli import main

    main(["extract_column_stats", "--root", smallest, "--option", "columns=VERPR,STPRS", "--output", f"{scratch}/stats"])
    assert {r.column_name for r in spark.read.parquet(f"{scratch}/stats").collect()} == {"VERPR", "STPRS"}
