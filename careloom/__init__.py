"""Quality reporting and back-office jobs for a clinic network's records, on Apache Spark."""

from careloom.session import build_session
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse

__all__ = ["Chart", "Warehouse", "build_session"]
