"""Helpers to union DataFrames, add expensive columns, unpivot code slots and add subtotals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    upper,
)

from careloom.functions.codes import clean_code
from careloom.operators.picking import latest_per_key

ALL = "(all)"
NONE = "(none)"


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Predicate pushdown inlines a column's full expression into every filter on it and moves those
    filters below joins. Spark cannot do this with generator output, so a single-row generator acts
    as an optimization barrier for expensive expressions.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(values)))


def unpivot_codes(rows: DataFrame, slots: str, distinct: bool = False) -> DataFrame:
    """Explode an array of code slots into one row per non-blank ``code``, with a 1-based ``slot``.

    If ``distinct`` is set, codes are deduplicated within each input row and ``slot`` is omitted.
    """
    other_cols = [name for name in rows.columns if name != slots]
    if distinct:
        codes = array_distinct(transform(array_distinct(slots), clean_code))
        return rows.select(*other_cols, explode(codes).alias("code")).dropna(
            subset="code"
        )
    trimmed = trim("raw_code")
    return (
        rows.select(*other_cols, posexplode(slots).alias("offset", "raw_code"))
        .filter(trimmed != "")
        .select(
            *other_cols, (col("offset") + 1).alias("slot"), upper(trimmed).alias("code")
        )
    )


def with_subtotals(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    crossed: bool = False,
) -> DataFrame:
    """Aggregate by string columns, labelling subtotals ``(all)`` and null values ``(none)``.

    Uses a rollup over ``dimensions``, or a cube if ``crossed`` is set. Each subtotal is computed
    from the input rows, not from lower-level subtotals. The grand total is included even if the
    input is empty.
    """
    labelled = rows.fillna(NONE, list(dimensions))
    grouped = labelled.cube(*dimensions) if crossed else labelled.rollup(*dimensions)
    totals = grouped.agg(*measures).withColumn("_found", lit(True))
    candidates = stack([totals, rows.limit(0).agg(*measures)]).fillna(
        ALL, list(dimensions)
    )
    return latest_per_key(candidates, dimensions, ["_found"]).drop("_found")
