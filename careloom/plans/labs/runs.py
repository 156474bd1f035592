"""Billing run history, referenced by run number from audit log rows and procedures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from careloom.functions.days import day_literal, timestamp_literal
from careloom.plans.labs.settings import LabSettings
from careloom.sources.warehouse import TableChange, Warehouse, replace

RUNS = "lab_runs"


@dataclass(frozen=True)
class BillingRun:
    """A billing run. Runs are numbered from 1 in publish order, regardless of run time."""

    number: int
    settings: LabSettings
    streamed: bool = False

    @classmethod
    def next_in(
        cls, warehouse: Warehouse, settings: LabSettings, streamed: bool = False
    ) -> BillingRun:
        """Return a new run, or resume the latest run if it is a matching streaming run.

        A batch run ends when it is published. A streaming run continues as long as subsequent
        calls use the same run time and options.
        """
        last_run = cls(len(warehouse.parts(RUNS)), settings, streamed)
        should_resume = streamed and last_run.is_recorded_in(warehouse)
        return (
            last_run if should_resume else cls(last_run.number + 1, settings, streamed)
        )

    def is_recorded_in(self, warehouse: Warehouse) -> bool:
        """Return whether this run's ``record`` has been published."""
        return warehouse.holds(RUNS, self._name)

    def record(self, spark: SparkSession) -> TableChange:
        """Build the change that adds this run to ``RUNS``, to publish with its first results."""
        settings = self.settings
        row = spark.range(0, 1, numPartitions=1).select(
            lit(self.number).alias("run_nbr"),
            timestamp_literal(settings.run_time).alias("run_time"),
            day_literal(settings.service_date).alias("service_date"),
            lit(settings.location_id).cast("string").alias("location_id"),
            lit(settings.dry_run).alias("dry_run"),
            lit(settings.logging).alias("logging"),
            lit(self.streamed).alias("streamed"),
        )
        return replace(RUNS, row, self._name)

    @property
    def _name(self) -> str:
        return f"{self.number},streamed={self.streamed},{self.settings.run_name}"
