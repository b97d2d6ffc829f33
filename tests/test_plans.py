"""Plan properties: products are lazy, stay in the JVM, and shuffle as designed."""

from __future__ import annotations

import re

from erpmeld.columns import MATERIAL_TABLES, ORDER_TABLES
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.sources.extracts import load_extracts

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_building_products_runs_no_job(spark, smallest):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    try:
        build_local_material(load_extracts(spark, smallest, MATERIAL_TABLES))
        build_process_order(load_extracts(spark, smallest, ORDER_TABLES))
        assert tracker.getJobIdsForGroup("plan-only") == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_products_have_no_python_or_cross_products(spark, smallest, capsys):
    for df in (build_local_material(load_extracts(spark, smallest, MATERIAL_TABLES)),
               build_process_order(load_extracts(spark, smallest, ORDER_TABLES))):
        plan = _plan(df, capsys)
        for word in FORBIDDEN:
            assert word not in plan


def test_scans_read_only_needed_columns(spark, smallest, capsys):
    plan = _plan(build_process_order(load_extracts(spark, smallest, ORDER_TABLES)), capsys)
    afko = re.search(r"parquet.*afko.parquet.*?ReadSchema: (struct<[^>]*>)", plan, re.S)
    assert afko and "GAMNG" not in afko.group(1) and "extracted_at" not in afko.group(1)


def _exchanges(plan: str) -> list[list[str]]:
    """Hash-partitioning keys of every shuffle in a formatted plan, without expression ids."""
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: .*\nArguments: hashpartitioning\(([^)]*)\)", plan)
    return [[re.sub(r"#\d+", "", k).strip() for k in keys.split(",")[:-1]] for keys in found]


def _without_broadcasts(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    return saved


def test_order_inputs_shuffle_once_each_at_scale(spark, smallest, capsys):
    saved = _without_broadcasts(spark)
    try:
        plan = _plan(build_process_order(load_extracts(spark, smallest, ORDER_TABLES)), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    shuffles = _exchanges(plan)
    by_order = [s for s in shuffles if s == ["SOURCE_SYSTEM_ERP", "AUFNR"]]
    by_material = [s for s in shuffles if s == ["SOURCE_SYSTEM_ERP", "MATNR"]]
    # Headers, items and master data once each by order; items and
    # materials once each by material; nothing else.
    assert len(by_order) == 3 and len(by_material) == 2 and len(shuffles) == 5, shuffles


def _shuffled_by(plan: str, key: str) -> list[str]:
    """The columns of every shuffle by system and ``key``."""
    return re.findall(rf"\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(SOURCE_SYSTEM_ERP#\d+, {key}#\d+,", plan)


def test_joined_order_rows_do_not_move_by_material(spark, smallest, capsys):
    saved = _without_broadcasts(spark)
    try:
        plan = _plan(build_process_order(load_extracts(spark, smallest, ORDER_TABLES)), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    moved = _shuffled_by(plan, "MATNR")
    assert len(moved) == 2 and not any("FHORI" in columns for columns in moved), moved


def test_joined_order_rows_do_not_move_by_object_number(spark, smallest, capsys):
    from erpmeld.jobs.orders import process_order_with_changes

    saved = _without_broadcasts(spark)
    try:
        plan = _plan(process_order_with_changes(spark, smallest), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    moved = _shuffled_by(plan, "OBJNR")
    assert len(moved) == 2 and not any("FHORI" in columns for columns in moved), moved


def test_text_values_are_counted_without_the_names_of_their_columns(spark, smallest, capsys):
    from erpmeld.jobs.quality import text_column_stats

    shuffles = _exchanges(_plan(text_column_stats(spark, smallest), capsys))
    assert ["column", "SOURCE_SYSTEM_ERP", "value"] in shuffles, shuffles
    assert not any("column_name" in s for s in shuffles), shuffles


def test_material_inputs_shuffle_once_each_at_scale(spark, smallest, capsys):
    saved = _without_broadcasts(spark)
    try:
        plan = _plan(build_local_material(load_extracts(spark, smallest, MATERIAL_TABLES)), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    shuffles = _exchanges(plan)
    assert shuffles.count(["SOURCE_SYSTEM_ERP", "MATNR"]) == 2, shuffles
    assert shuffles.count(["SOURCE_SYSTEM_ERP", "MATNR", "BWKEY"]) == 2, shuffles
    assert ["SOURCE_SYSTEM_ERP", "MANDT", "MATNR", "BWKEY"] not in shuffles


def test_config_lookups_are_broadcast(spark, smallest, capsys):
    plan = _plan(build_local_material(load_extracts(spark, smallest, MATERIAL_TABLES)), capsys)
    assert plan.count("BroadcastHashJoin") >= 3


def test_hot_material_join_is_split_when_not_broadcast(spark, capsys):
    from tests.builders import tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # One material holds a third of all items (made-up codes).
        n = 3000
        t = tables(
            spark,
            afko=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "AUFNR": f"O{i}"} for i in range(n)],
            afpo=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "AUFNR": f"O{i}", "POSNR": "0001",
                   "MATNR": "HOT" if i % 3 == 0 else f"M{i}"} for i in range(n)],
            mara=[{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "MATNR": m, "ZZMDGM": "G"}
                  for m in ["HOT"] + [f"M{i}" for i in range(n)]],
        )
        df = build_process_order(t)
        rows = df.collect()
        plan = _plan(df, capsys)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 3000
    assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan


def test_late_materials_are_counted_before_the_material_lookup(spark, smallest, capsys):
    from erpmeld.jobs.reports import late_materials_top

    saved = _without_broadcasts(spark)
    try:
        plan = _plan(late_materials_top(spark, smallest), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    by_material = [s for s in _exchanges(plan) if s == ["SOURCE_SYSTEM_ERP", "MATNR"]]
    # The counts of the items and those of the materials; item rows themselves never move by material.
    assert len(by_material) == 2, plan
    assert "partial_count" in plan


def test_repeated_plants_of_the_null_material_go_before_the_shuffle(spark):
    from erpmeld.plans.materials import material_plants

    rows = [("ERP_A", None, "P1", None)] * 50 + [("ERP_A", None, None, None)] * 2 + [("ERP_A", "M", "P1", None), ("ERP_A", "M", "P2", "X")]
    marc = spark.createDataFrame(rows, "SOURCE_SYSTEM_ERP string, MATNR string, WERKS string, LVORM string")
    found = sorted(((r.MATNR, r.WERKS) for r in material_plants(marc).collect()), key=str)
    assert found == [("M", "P1"), (None, "P1"), (None, None)]


def test_order_completeness_spreads_the_items_of_a_material(spark, smallest, capsys):
    from erpmeld.jobs.reports import order_completeness

    saved = _without_broadcasts(spark)
    try:
        plan = _plan(order_completeness(spark, smallest), capsys)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert _exchanges(plan).count(["SOURCE_SYSTEM_ERP", "MATNR", "salt"]) == 2, plan


def test_order_completeness_broadcasts_no_extract(spark, smallest, capsys):
    from erpmeld.jobs.reports import order_completeness

    assert "BroadcastExchange" not in _plan(order_completeness(spark, smallest), capsys)
