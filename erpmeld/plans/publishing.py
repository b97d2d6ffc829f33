"""Publishing both products for every source system, and the unified views.

``publish_products`` writes each product in one job for all systems, one
folder per system (see ``erpmeld.sources.products``), then reports the rows
each folder holds by reading the written files back; only Parquet footers are
needed for that count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmeld.columns import SYSTEM
from erpmeld.functions.dates import DEFAULT_AS_OF
from erpmeld.plans.audits import union_all
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.sources.products import read_product, system_names, write_product


def publish_products(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    output_root: str,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write both products; return (product, system, n_rows written).

    Materials are reported for each system present in MARC, orders for each
    system present in AFKO.
    """
    builds = {
        "local_material": (build_local_material(tables), tables["marc"]),
        "process_order": (build_process_order(tables, as_of=as_of), tables["afko"]),
    }
    reports = []
    for product, (df, driving) in builds.items():
        systems = system_names(driving)
        write_product(df, output_root, product, systems)
        written = read_product(spark, output_root, product).groupBy(SYSTEM).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        reports.append(
            spark.createDataFrame([(s,) for s in systems], f"{SYSTEM} string").join(written, SYSTEM, "left").select(
                F.lit(product).alias("product"),
                SYSTEM,
                F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            )
        )
    return union_all(reports)
