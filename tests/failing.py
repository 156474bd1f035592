"""Warehouse fault injection for testing the state left by an interrupted run."""

from careloom import Warehouse
from careloom.sources.warehouse import TableChange


class Stopped(Exception):
    """Raised to simulate a process crash."""


class FailingWarehouse(Warehouse):
    """A reopened warehouse whose writes to ``table`` fail after ``successes`` successful writes."""

    def __init__(self, warehouse: Warehouse, table: str, successes: int = 0):
        super().__init__(warehouse.spark, warehouse.folder)
        self._table, self._successes = table, successes

    def stage(self, change: TableChange) -> str:
        staged_path = super().stage(change)
        if change.table == self._table:
            self._successes -= 1
            if self._successes < 0:
                raise Stopped(change.table)
        return staged_path


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse at its latest commit, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.folder)
