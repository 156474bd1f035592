"""Percentage calculation and formatting with safe division."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import NumericType

from careloom.functions.numbers import parse_decimal, percent, percent_text


def with_rate(
    table: DataFrame, numerator: str, denominator: str, symbol: bool = False
) -> DataFrame:
    """Add ``percent`` and ``percent_text`` from two columns, with a ``%`` sign if ``symbol``.

    The input columns may be numeric or free text. Instead of raising an error, the rate is null
    if either value is not a number or the denominator is not positive.
    """
    rate = percent(_as_decimal(table, numerator), _as_decimal(table, denominator))
    with_percent = table.withColumn("percent", rate)
    return with_percent.withColumn("percent_text", percent_text("percent", symbol))


def rate_by_group(
    table: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    symbol: bool = False,
) -> DataFrame:
    """Compute each group's rate as a ratio of sums, over rows where both values are numeric.

    ``counted`` is the number of such rows. Summing first weights every row by its denominator,
    unlike averaging the per-row rates.
    """
    numer = _as_decimal(table, numerator)
    denom = _as_decimal(table, denominator)
    is_valid = col("part").isNotNull() & col("whole").isNotNull()

    def sum_valid(name: str) -> Column:
        return F.sum(when(is_valid, col(name))).try_cast("decimal(30,10)")

    return (
        table.select(*keys, numer.alias("part"), denom.alias("whole"))
        .groupBy(*keys)
        .agg(
            count_if(is_valid).alias("counted"),
            percent(sum_valid("part"), sum_valid("whole"), digits=38).alias("percent"),
        )
        .withColumn("percent_text", percent_text("percent", symbol))
    )


def _as_decimal(table: DataFrame, name: str) -> Column:
    if isinstance(table.schema[name].dataType, NumericType):
        return col(name).try_cast("decimal(30,10)")
    return parse_decimal(col(name))
