"""Schema drift between source systems.

``implied_types`` reads the values of one table and reports, per system and
column, the type its values imply: for text, over non-null non-empty values
(untrimmed), ``integer`` if all are an optional minus and digits, ``double``
if all are decimal numbers, ``date`` if all are real ``yyyy-MM-dd`` dates,
else ``string``; a system without such values gets no type.  Other columns
report their stored type for every system with rows.

``compare_types`` lines two sides up by column name (case-sensitive) and
labels each column ``match``, ``type_mismatch``, ``left_only``,
``right_only`` or ``absent``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpmeld.functions.dates import parse_text_date

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


# Value classes as bits: every integer is also a decimal number; dates are neither.
_INTEGER, _DECIMAL, _DATE = 1, 2, 4


def value_class(c: Column) -> Column:
    """Bit mask of what a present text value could be; null for null or empty values."""
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("int"))
        .when(c.rlike(INTEGER_TEXT), F.lit(_INTEGER | _DECIMAL))
        .when(c.rlike(DECIMAL_TEXT), F.lit(_DECIMAL))
        .when(parse_text_date(c).isNotNull(), F.lit(_DATE))
        .otherwise(F.lit(0))
    )


def implied_types(df: DataFrame, group_col: str, skip: Sequence[str] = ()) -> DataFrame:
    """Rows ``(group_col, column_name, implied_type)``, one per group and column.

    The text cells are turned into (column, value) pairs and each value is
    classified once; ``bit_and`` over a column's classes keeps exactly the
    classes shared by all its present values (null when it has none).  The
    aggregation key is (group, column), a handful of keys per task, so the
    pre-aggregation before the shuffle leaves a few rows per task.
    """
    columns = [f for f in df.schema.fields if f.name != group_col and f.name not in skip]
    texts = [f.name for f in columns if isinstance(f.dataType, StringType)]
    others = [f for f in columns if not isinstance(f.dataType, StringType)]
    frames = []
    if texts:
        cells = df.select(
            group_col,
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
            ).alias("cell"),
        )
        classes = cells.groupBy(group_col, F.col("cell.column_name").alias("column_name")).agg(
            F.bit_and(value_class(F.col("cell.value"))).alias("k")
        )
        k = F.col("k")
        kind = (
            F.when(k.isNull(), F.lit(None).cast("string"))
            .when(k.bitwiseAND(_INTEGER) != 0, F.lit("integer"))
            .when(k.bitwiseAND(_DECIMAL) != 0, F.lit("double"))
            .when(k.bitwiseAND(_DATE) != 0, F.lit("date"))
            .otherwise(F.lit("string"))
        )
        frames.append(classes.select(group_col, "column_name", kind.alias("implied_type")))
    if others:
        stored = F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("implied_type")) for f in others]
        )
        groups = df.select(group_col).distinct()
        frames.append(
            groups.select(group_col, F.explode(stored).alias("m")).select(group_col, "m.column_name", "m.implied_type")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def drift_status(left: Column, right: Column) -> Column:
    return (
        F.when(left.isNull() & right.isNull(), F.lit("absent"))
        .when(right.isNull(), F.lit("left_only"))
        .when(left.isNull(), F.lit("right_only"))
        .when(left == right, F.lit("match"))
        .otherwise(F.lit("type_mismatch"))
    )


def compare_types(left: DataFrame, right: DataFrame, keys: Sequence[str], type_col: str) -> DataFrame:
    """Full outer join of two (keys..., type_col) tables into left/right types and a status."""
    lhs = left.select(*keys, F.col(type_col).alias("left_type"))
    rhs = right.select(*keys, F.col(type_col).alias("right_type"))
    joined = lhs.join(rhs, list(keys), "full_outer")
    return joined.withColumn("status", drift_status(F.col("left_type"), F.col("right_type")))
