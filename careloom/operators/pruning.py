"""Runtime filtering, which prunes at scan time most rows that a later join would discard.

Jobs on a subset of patients aggregate each large table to a few rows per patient before joining to
that subset, so a hot patient key never sends all its raw rows to one task. Spark's runtime filter
offsets the cost of joining late: it builds a Bloom filter of the materialized keys on the executors
and pushes it below the aggregation into the scans. ``RECOMMENDED_CONF`` limits the size of the
filter and of its source table; above those limits, the join runs without a filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.sources.scratch import materialize

_MIN_ID = -(2**63)


def as_runtime_filter_source(materialized: DataFrame, id_col: str) -> DataFrame:
    """Return the rows with a non-null integer ID, in a form Spark can build a runtime filter from.

    Spark only builds a runtime filter from a scan with a comparison predicate. A materialized
    table's predicates were applied on write, so this adds a placeholder that every ID satisfies.
    """
    return materialized.filter(col(id_col) >= _MIN_ID)


def filter_by_keys(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` to ``keys`` with runtime scan pruning. Expects few rows per ``key``."""
    distinct_keys = materialize(keys.select(key).distinct(), "keys")
    return facts.join(as_runtime_filter_source(distinct_keys, key), key)
