"""Data-quality audits of raw extracts and finished products, as report DataFrames.

Every audit is an aggregation over the data it checks; only schemas (column
names and types, which are metadata) are assembled on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpmeld.columns import PRODUCT_KEYS, SYSTEM, TEXT_DATE_COLUMNS, schema
from erpmeld.functions.dates import is_bad_text_date
from erpmeld.functions.predicates import all_present, not_deleted
from erpmeld.operators import profiling
from erpmeld.operators.dedup import duplicate_groups
from erpmeld.operators.drift import compare_types, drift_status, implied_types

PROFILE_COLUMNS = [
    "NTGEW",
    "on_time_flag",
    "actual_on_time_deviation",
    "order_finish_timestamp",
    "order_start_timestamp",
]
PRICE_COLUMNS = ["VERPR", "STPRS", "PEINH", "LAEPR"]

QUARANTINE_SCHEMA = schema(
    "table_name string, column_name string, SOURCE_SYSTEM_ERP string, AUFNR string, "
    "POSNR string, raw_value string"
)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def plant_duplicate_groups(marc: DataFrame) -> DataFrame:
    """(system, material, plant) groups with more than one active MARC row."""
    active = marc.where(not_deleted("LVORM")).select(SYSTEM, "MATNR", "WERKS")
    return duplicate_groups(active, [SYSTEM, "MATNR", "WERKS"])


def duplicate_summary(marc: DataFrame, t001k: DataFrame) -> DataFrame:
    """Number of duplicate key groups per system in filtered MARC and filtered T001K.

    Every system present in either input gets both rows; ``has_duplicates``
    tells whether the deduplication step changes anything.
    """
    marc_groups = marc.groupBy(SYSTEM, "MATNR", "WERKS").agg(
        F.count_if(not_deleted("LVORM")).alias("n")
    )
    area_groups = t001k.groupBy(SYSTEM, "MANDT", "BWKEY", "BUKRS").agg(
        F.count_if(all_present("MANDT", "BWKEY", "BUKRS")).alias("n")
    )
    counts = {
        "marc": marc_groups.groupBy(SYSTEM).agg(F.count_if(F.col("n") > 1).alias("n_groups")),
        "t001k": area_groups.groupBy(SYSTEM).agg(F.count_if(F.col("n") > 1).alias("n_groups")),
    }
    systems = marc.select(SYSTEM).union(t001k.select(SYSTEM)).distinct()
    rows = [
        systems.join(c, SYSTEM, "left").select(
            F.lit(name).alias("table_name"),
            SYSTEM,
            F.coalesce("n_groups", F.lit(0)).cast("bigint").alias("n_groups"),
        )
        for name, c in counts.items()
    ]
    return union_all(rows).withColumn("has_duplicates", F.col("n_groups") > 0)


def preview(df: DataFrame, requested: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of the requested columns that exist, in request order.

    Missing names are skipped; with none left the preview is empty.  Which
    rows come first is not defined.
    """
    present = [c for c in requested if c in df.columns]
    if not present:
        return df.limit(0).select()
    return df.select(*present).limit(n)


def column_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type) of each table as stored."""
    rows = [
        (table, pos, name, kind)
        for table, df in tables.items()
        for pos, name, kind in profiling.schema_rows(df)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def schema_parity(
    spark: SparkSession, products: Mapping[str, tuple[StructType, StructType]]
) -> DataFrame:
    """Compare each product's schema as built for two systems, column by column.

    ``products`` maps a product name to (left schema, right schema).
    """
    left_rows, right_rows = [], []
    for product, (left, right) in products.items():
        left_rows += [(product, f.name, f.dataType.simpleString()) for f in left.fields]
        right_rows += [(product, f.name, f.dataType.simpleString()) for f in right.fields]
    spec = "product string, column_name string, data_type string"
    left_df = spark.createDataFrame(left_rows, spec)
    right_df = spark.createDataFrame(right_rows, spec)
    return compare_types(left_df, right_df, ["product", "column_name"], "data_type").select(
        "product", "column_name", "left_type", "right_type", "status"
    )


def price_stats(mbew: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the valuation prices."""
    return profiling.numeric_summary(mbew, [SYSTEM], PRICE_COLUMNS, quantiles=None)


def requested_column_stats(tables: Mapping[str, DataFrame], requested: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the requested
    columns, per table and system.

    A table contributes the requested columns it has (names it lacks are
    skipped); a table with none of them contributes nothing.  Each table is
    one aggregation pass.
    """
    frames = []
    for name, df in tables.items():
        present = [c for c in requested if c in df.columns]
        if present:
            stats = profiling.numeric_summary(df, [SYSTEM], present, quantiles=None)
            frames.append(stats.select(F.lit(name).alias("table_name"), "*"))
    if not frames:  # no table has any requested column: the same columns, no rows
        name, df = next(iter(tables.items()))
        stats = profiling.numeric_summary(df.withColumn("none", F.lit(0.0)), [SYSTEM], ["none"], quantiles=None)
        return stats.select(F.lit(name).alias("table_name"), "*").where("false")
    return union_all(frames)


def order_profile(process_order: DataFrame, quantiles: str = "exact") -> DataFrame:
    """Summary statistics with quartiles of the order measures per system."""
    return profiling.numeric_summary(process_order, [SYSTEM], PROFILE_COLUMNS, quantiles=quantiles)


def product_key_uniqueness(products: Mapping[str, DataFrame]) -> DataFrame:
    """Each primary key column tested alone, per product and system."""
    return union_all(
        profiling.key_uniqueness(df, [SYSTEM], PRODUCT_KEYS).select(
            F.lit(name).alias("product"),
            SYSTEM,
            "key_column",
            "n_rows",
            "n_duplicate_keys",
            "is_unique",
        )
        for name, df in products.items()
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN for doubles) of every column per system."""
    return profiling.missing_counts(df, [SYSTEM], list(df.columns)).select(SYSTEM, "column_name", "n_missing")


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns that hold no value in a system."""
    return profiling.empty_columns(df, [SYSTEM], list(df.columns))


def exact_repeat_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows identical in every column, counted per table and system."""
    return union_all(
        profiling.repeat_counts(df, [SYSTEM]).select(
            F.lit(name).alias("table_name"), SYSTEM, "n_rows", "n_distinct", "n_repeats"
        )
        for name, df in tables.items()
    )


def input_drift(
    tables: Mapping[str, DataFrame], left_system: str = "ERP_A", right_system: str = "ERP_B"
) -> DataFrame:
    """Per table and column: the type each system's values imply, and whether they agree.

    Every column of every table gets a row (``absent`` when neither system
    has values for it, even when the table has no rows); the column list
    comes from the table schemas.
    """
    implied = union_all(
        implied_types(df, SYSTEM).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    sides = implied.groupBy("table_name", "column_name").agg(
        F.max(F.when(F.col(SYSTEM) == left_system, F.col("implied_type"))).alias("left_type"),
        F.max(F.when(F.col(SYSTEM) == right_system, F.col("implied_type"))).alias("right_type"),
    )
    first = next(iter(tables.values()))
    columns = first.sparkSession.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns if c != SYSTEM],
        "table_name string, column_name string",
    )
    report = columns.join(sides, ["table_name", "column_name"], "left")
    return report.withColumn("status", drift_status(F.col("left_type"), F.col("right_type")))


def bad_text_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per present-but-invalid text date in the order extracts.

    Missing values (null, empty, blanks, ``00000000``) and valid
    ``yyyy-MM-dd`` dates give no row; repeated input rows give repeated rows.
    Each table is scanned once with all its date columns side by side, and
    nothing is shuffled.
    """
    frames = []
    for table, columns in TEXT_DATE_COLUMNS.items():
        if table not in tables:
            continue
        df = tables[table]
        item = F.col("POSNR") if table == "afpo" else F.lit(None).cast("string")
        cells = F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
            )
        ).alias("cell")
        frames.append(
            df.select(F.lit(table).alias("table_name"), SYSTEM, "AUFNR", item.alias("POSNR"), cells)
            .where(is_bad_text_date(F.col("cell.raw_value")))
            .select(
                "table_name", "cell.column_name", SYSTEM, "AUFNR", "POSNR", "cell.raw_value"
            )
        )
    return union_all(frames)


def _measures(name: str, df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Profile, missing values and empty columns of a product, from one aggregation over it."""
    columns = list(df.columns)
    wide = df.groupBy(SYSTEM).agg(
        *profiling.summary_aggregates(df, numeric, "approx"), *profiling.missing_aggregates(df, columns)
    )
    metrics = {"n": "n", "mean": "mean", "stddev": "sd", "min": "min", "max": "max"}
    cells = [
        (f"'profile', '{c}', '{metric}', double({source}{i}), null", "true")
        for i, c in enumerate(numeric)
        for metric, source in metrics.items()
    ]
    cells += [
        (f"'profile', '{c}', '{metric}', double(q{i}[{k}]), null", "true")
        for i, c in enumerate(numeric)
        for k, metric in enumerate(("p25", "p50", "p75"))
    ]
    for i, c in enumerate(columns):
        found = f"'{c}', 'n_missing', double(m{i}), concat(m{i}, ' of ', n_rows)"
        cells += [(f"'missing_values', {found}", "true"), (f"'empty_columns', {found}", f"m{i} = n_rows")]
    rows = ", ".join(f"{cell}, {holds}" for cell, holds in cells)
    report = wide.selectExpr(SYSTEM, f"stack({len(cells)}, {rows}) AS (check, column_name, metric, value, detail, holds)")
    return report.where("holds").select(F.lit(name).alias("product"), SYSTEM, "check", "column_name", "metric", "value", "detail")


def output_report(spark: SparkSession, products: dict[str, DataFrame]) -> DataFrame:
    """The long audit table over already built or published products."""
    numeric = {
        "local_material": ["VERPR", "STPRS", "PEINH", "no_of_duplicates"],
        "process_order": PROFILE_COLUMNS,
    }
    parts = []
    for name, df in products.items():
        parts.append(_measures(name, df, numeric[name]))
        keys = profiling.key_uniqueness(df, [SYSTEM], ["primary_key_intra", "primary_key_inter"])
        parts.append(
            keys.select(
                F.lit(name).alias("product"),
                SYSTEM,
                F.lit("key_uniqueness").alias("check"),
                F.col("key_column").alias("column_name"),
                F.lit("n_duplicate_keys").alias("metric"),
                F.col("n_duplicate_keys").cast("double").alias("value"),
                F.when(F.col("is_unique"), "unique").otherwise("not unique").alias("detail"),
            )
        )
        types = spark.createDataFrame(
            [(name, pos, col, kind) for pos, col, kind in profiling.schema_rows(df)],
            "product string, position int, column_name string, data_type string",
        )
        parts.append(
            types.select(
                "product",
                F.lit(None).cast("string").alias(SYSTEM),
                F.lit("column_types").alias("check"),
                "column_name",
                F.lit("position").alias("metric"),
                F.col("position").cast("double").alias("value"),
                F.col("data_type").alias("detail"),
            )
        )
    return union_all(parts)
