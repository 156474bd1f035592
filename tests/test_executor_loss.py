"""Tests that jobs using row numbering, salting or iteration tolerate shuffle recomputation."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_matches_sql
from tests.test_sql_agreement import STANDARD_RUNS, get_reference_sql


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, pause: float
) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle map output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_output() -> None:
        for _ in range(times):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name",
    [
        "safety_net_eligibility",
        "panel_transfer_partial",
        "panel_change_counts",
        "lab_test_stamps",
        "charge_chain_balances",
    ],
)
def test_results_match_reference_sql_after_shuffle_output_loss(
    spark, messy_folder, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with losing_shuffle_output(session, times=60, pause=0.4):
        result_df = STANDARD_RUNS[name](session, messy_folder)
    assert_matches_sql(result_df, get_reference_sql(name), messy_folder)
