"""Row count metrics collected during writes, to avoid rescanning tables for change counts."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class RowCounter:
    """Collects named row counts across one or more writes using Spark observations."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def count(self, rows: DataFrame, /, **conditions: Column) -> DataFrame:
        """Return ``rows`` with an observation counting each condition's matches on the next action.

        Only apply projections between this call and the write. The counts are then collected in
        the write tasks, where Spark accepts one attempt per task, so they stay exact even if an
        executor is lost.
        """
        observation = Observation()
        self._observations.append(observation)
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return rows.observe(observation, *counts)

    def counts(self) -> dict[str, int]:
        """Return all counts by name, blocking until every observed DataFrame has been written."""
        return {
            name: count for obs in self._observations for name, count in obs.get.items()
        }
