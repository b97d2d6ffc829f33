"""Products keep their declared schema whatever types the extract dates arrive in."""

from __future__ import annotations

from pyspark.sql import functions as F

from erpmeld.columns import AFKO_DATES, MATERIAL_TABLES, ORDER_TABLES, PRODUCT_SCHEMAS, TEXT_DATE_COLUMNS
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.sources.extracts import load_extracts


def shape(schema):
    """Names and types in order; nullability is not part of the product contract."""
    return [(f.name, f.dataType) for f in schema.fields]


def test_local_material_schema(spark, smallest):
    product = build_local_material(load_extracts(spark, smallest, MATERIAL_TABLES))
    assert shape(product.schema) == shape(PRODUCT_SCHEMAS["local_material"])


def test_process_order_schema_from_text_dates(spark, smallest):
    product = build_process_order(load_extracts(spark, smallest, ORDER_TABLES))
    assert shape(product.schema) == shape(PRODUCT_SCHEMAS["process_order"])


def test_process_order_from_typed_dates_equals_text_dates(spark, smallest):
    text = load_extracts(spark, smallest, ORDER_TABLES)
    typed = dict(text)
    for table, columns in TEXT_DATE_COLUMNS.items():
        typed[table] = text[table].withColumns(
            {c: F.when(F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(c).try_cast("date")) for c in columns}
        )
    assert typed["afko"].schema[AFKO_DATES[0]].dataType.simpleString() == "date"
    from_typed = build_process_order(typed)
    from_text = build_process_order(text)
    assert shape(from_typed.schema) == shape(PRODUCT_SCHEMAS["process_order"])
    assert from_typed.exceptAll(from_text).count() == 0 and from_text.exceptAll(from_typed).count() == 0
