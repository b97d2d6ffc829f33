"""Small hand-made extract tables for rule tests.

All identifiers and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.columns import EXTRACT_SCHEMAS


def extract(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """An extract DataFrame with the declared schema; unspecified columns are null."""
    schema = EXTRACT_SCHEMAS[table]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Extracts for every table named, empty for the others of a product build."""
    names = ("mara", "marc", "mbew", "t001w", "t001k", "t001", "afko", "afpo", "aufk", "cdpos")
    return {t: extract(spark, t, rows.get(t, [])) for t in names}
