"""Extract reading (Parquet and CSV) and product writing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from erpmeld.columns import EXTRACT_SCHEMAS
from erpmeld.jobs import products, quality
from erpmeld.plans.materials import build_local_material
from erpmeld.sources.extracts import load_extracts, read_csv_extract, read_extract, write_csv_extract
from tests.builders import extract


def test_declared_types_on_read(spark, smallest):
    for table, declared in EXTRACT_SCHEMAS.items():
        assert read_extract(spark, smallest, table).schema == declared


def test_system_filter_reaches_the_scan(spark, smallest, capsys):
    read_extract(spark, smallest, "afpo", system="ERP_B").select("AUFNR").explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(SOURCE_SYSTEM_ERP), EqualTo(SOURCE_SYSTEM_ERP,ERP_B)]" in plan
    assert "ReadSchema: struct<SOURCE_SYSTEM_ERP:string,AUFNR:string>" in plan


def test_csv_round_trip_keeps_codes_blanks_and_nan(spark, scratch):
    rows = [
        {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "MATNR": "000123", "LVORM": " ", "NTGEW": float("nan")},
        {"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "MATNR": "000124", "LVORM": None, "NTGEW": 1.5},
    ]
    mara = extract(spark, "mara", rows)
    path = os.path.join(scratch, "mara.csv")
    # Reverse the column order: the reader binds by header name, not position.
    write_csv_extract(mara.select(*reversed(mara.columns)), path)
    back = read_csv_extract(spark, path, EXTRACT_SCHEMAS["mara"])
    assert back.schema == EXTRACT_SCHEMAS["mara"]
    got = {r.MATNR: r for r in back.collect()}
    assert got["000123"].LVORM == " " and got["000124"].LVORM is None
    assert got["000123"].NTGEW != got["000123"].NTGEW and got["000124"].NTGEW == 1.5


def test_missing_csv_column_reads_as_typed_null(spark, scratch):
    aufk = extract(spark, "aufk", [{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": "100", "AUFNR": "1", "OBJNR": "OR1"}])
    path = os.path.join(scratch, "aufk.csv")
    write_csv_extract(aufk.drop("ZZGLTRP_ORIG"), path)
    back = read_csv_extract(spark, path, EXTRACT_SCHEMAS["aufk"])
    assert back.collect()[0].ZZGLTRP_ORIG is None


def test_publish_all_reports_rows_written(spark, smallest, scratch):
    report = {(r.product, r.SOURCE_SYSTEM_ERP): r.n_rows
              for r in products.publish_all(spark, smallest, output_root=scratch).collect()}
    again = {(r.product, r.SOURCE_SYSTEM_ERP): r.n_rows
             for r in products.publish_all(spark, smallest, output_root=scratch).collect()}
    assert report == again and len(report) == 4
    for (product, system), n in report.items():
        built = {"local_material": products.unified_materials, "process_order": products.unified_orders}[product]
        assert built(spark, smallest).where(F.col("SOURCE_SYSTEM_ERP") == system).count() == n


def test_extract_validation_appends_a_quarantine_run(spark, smallest, scratch):
    first = quality.extract_validation(spark, smallest, quarantine_root=scratch).count()
    second = quality.extract_validation(spark, smallest, quarantine_root=scratch)
    assert first > 0 and second.count() == first
    assert second.where(F.col("raw_value").isin("", "00000000")).count() == 0
    runs = [d for d in os.listdir(os.path.join(scratch, "bad_text_dates")) if d.startswith("run_id=")]
    assert len(runs) == 2


def test_per_system_csv_layout_builds_the_same_product(spark, smallest, scratch):
    from erpmeld.columns import ORDER_TABLES
    from erpmeld.plans.orders import build_process_order

    # One folder of upper-case, prefixed CSV files for one system.
    for table in ORDER_TABLES:
        df = read_extract(spark, smallest, table, system="ERP_B")
        write_csv_extract(df, os.path.join(scratch, "system_2", f"PRD_{table.upper()}.csv"))
    layout = "{root}/system_2/PRD_{TABLE}.csv"
    from_csv = build_process_order(load_extracts(spark, scratch, ORDER_TABLES, fmt="csv", layout=layout))
    from_parquet = build_process_order(load_extracts(spark, smallest, ORDER_TABLES, system="ERP_B"))
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_command_line_writes_a_job_result(spark, smallest, scratch):
    from erpmeld.cli import available_jobs, main

    assert {"local_material", "process_order", "publish_all"} <= set(available_jobs())
    out = os.path.join(scratch, "buckets")
    main(["delivery_bucket_summary", "--root", smallest, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_command_line_passes_job_options(spark, smallest, scratch):
    from erpmeld.cli import main

    products_root = os.path.join(scratch, "products")
    report = os.path.join(scratch, "report")
    main(["publish_all", "--root", smallest, "--option", f"output_root={products_root}", "--output", report])
    assert spark.read.parquet(report).count() == 4
    assert os.path.isdir(os.path.join(products_root, "process_order", "SOURCE_SYSTEM_ERP=ERP_A"))


def test_empty_result_replaces_earlier_output(spark, smallest, scratch):
    from erpmeld.columns import MATERIAL_TABLES, ORDER_TABLES
    from erpmeld.plans.publishing import publish_products
    from erpmeld.sources.extracts import load_extracts

    tables = load_extracts(spark, smallest, {*MATERIAL_TABLES, *ORDER_TABLES})
    report = publish_products(spark, tables, scratch)
    assert all(scratch in f for f in report.inputFiles())  # the extracts are not read again
    first = {(r.product, r.SOURCE_SYSTEM_ERP): r.n_rows for r in report.collect()}
    assert first["local_material", "ERP_B"] > 0
    deleted = F.when(F.col("SOURCE_SYSTEM_ERP") == "ERP_B", "X").otherwise(F.col("LVORM"))
    tables["marc"] = tables["marc"].withColumn("LVORM", deleted)
    again = {(r.product, r.SOURCE_SYSTEM_ERP): r.n_rows for r in publish_products(spark, tables, scratch).collect()}
    assert again == first | {("local_material", "ERP_B"): 0}


def test_doubled_quotes_stay_in_one_field(spark, scratch):
    from erpmeld.sources.extracts import read_csv_extract

    path = f"{scratch}/plants.csv"
    with open(path, "w") as f:
        f.write('WERKS,NAME1,LAND1\n1000,"Plant ""North"", hall 2",DE\n')
    row = read_csv_extract(spark, path, spark.createDataFrame([], "WERKS string, NAME1 string, LAND1 string").schema).first()
    assert tuple(row) == ("1000", 'Plant "North", hall 2', "DE")
