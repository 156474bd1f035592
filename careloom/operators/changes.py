"""Update operations that return a new DataFrame instead of modifying a table in place."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from careloom.operators.skew import salted_join

UPDATED = "_updated"


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true, evaluating all values on the original row."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    key_repeats: bool = False,
    marked: bool = False,
) -> DataFrame:
    """Update ``table`` from the same-named columns of ``changes``, joining on ``key``.

    ``changes`` must be unique on ``key``. No rows are inserted or deleted, and nulls in ``changes``
    overwrite existing values. Set ``key_repeats`` if ``table`` is materialized and has duplicate
    keys: the join is then salted by partition ID so that heavy duplication does not cause skew.
    If ``marked`` is set, the result has an extra ``UPDATED`` column that is true for matched rows.
    """
    new_names = {name: f"_new_{name}" for name in changes.columns if name != key}
    incoming = changes.withColumnsRenamed(new_names).withColumn(UPDATED, lit(True))
    if key_repeats:
        with_partition_id = table.withColumn("_partition", spark_partition_id())
        joined = salted_join(with_partition_id, incoming, [key], "_partition", "left")
    else:
        joined = table.join(incoming, key, "left")
    values = {name: col(new_name) for name, new_name in new_names.items()}
    updated = update_where(joined, col(UPDATED), values).select(*table.columns, UPDATED)
    return updated if marked else updated.drop(UPDATED)


def filter_to_changed_days(
    history: DataFrame, changes: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``history`` to the dates in ``changes``, so a late-arriving row adds only one day.

    The dates are collected to the driver first because Parquet row group skipping only works with
    literal predicates. The collected list is small, with at most one entry per calendar day.
    """
    days = changes.select(col(date_col).cast("string")).dropna().distinct().collect()
    date_literals = ", ".join(f"DATE '{day}'" for (day,) in sorted(days))
    return history.filter(f"`{date_col}` IN ({date_literals})" if days else "false")
