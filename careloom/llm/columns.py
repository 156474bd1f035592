"""Column expression helpers for DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, nullif, transform, xxhash64

RANKING_KEY_TYPE = "struct<id:bigint,digest:bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def ranking_key(id_col: str, content_col: str) -> Column:
    """Build a struct that sorts rows by id, nulls last, with a content hash as the tiebreaker."""
    return F.struct(
        coalesce(col(id_col).cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(content_col).alias("digest"),
    )


def id_from_ranking_key(key: Column) -> Column:
    """Extract the original id from a ``ranking_key``."""
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))
