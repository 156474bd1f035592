"""Helpers for inspecting a job's physical plans, including those of its intermediate writes."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from threading import Lock
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_PLAN_CAPTURE_LOCK = Lock()


def explain(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with _PLAN_CAPTURE_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def capture_query_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its writes, followed by the plan of its result."""
    plans = []

    def with_plan_capture(write_method: Callable) -> Callable:
        def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(explain(writer._df))
            write_method(writer, *args, **kwargs)

        return capture_and_write

    wrappers = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "save")
    }
    with patch.multiple(DataFrameWriter, **wrappers):
        result_df = job()
    return "".join([*plans, explain(result_df)])


def sum_plan_metric(
    executed_df: DataFrame, operator: str, metric: str, containing: str = ""
) -> int:
    """Sum a metric over plan nodes matched by name and description. Collect the DataFrame first."""

    def sum_subtree(node: JavaObject) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        is_match = operator in name and containing in node.simpleString(1000)
        node_value = node.metrics().apply(metric).value() if is_match else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(executed_df._jdf.queryExecution().executedPlan())


def count_join_output_rows(executed_df: DataFrame) -> int:
    """Return the total number of rows output by all joins in an already collected DataFrame."""
    return sum_plan_metric(executed_df, "Join", "numOutputRows")


def create_large_extract_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans as for a large extract, broadcasting only master tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session
