"""Fault injection: fail a load mid-batch and restart it to verify that a deployment can recover."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantmill.plans.merge import load_pending, get_loaded_signature
from grantmill.schemas import ASSIGNEE, CPC
from grantmill.sources.landing import Landing
from grantmill.sources.warehouse import Part, Warehouse


class SimulatedFailure(RuntimeError):
    """Raised deliberately to interrupt a load."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails halfway through writing the next batch once the windows in `after` are loaded."""

    def __init__(self, spark: SparkSession, root: str, after: list[date]):
        super().__init__(spark, root)
        self._after = after

    def stage(self, name: str, rows: DataFrame, *subfolders: str) -> Part:
        if name in (ASSIGNEE.name, CPC.name) and all(
            get_loaded_signature(self, window_end) for window_end in self._after
        ):
            raise SimulatedFailure(f"stopped before writing {name}")
        return super().stage(name, rows, *subfolders)


def load_with_simulated_failure(landing: Landing, root: str) -> Warehouse:
    """Load all landed windows into the warehouse at `root`, failing during the middle window and then restarting."""
    windows = landing.windows()
    with suppress(SimulatedFailure):
        load_pending(
            landing,
            FaultInjectingWarehouse(
                landing.spark, root, after=windows[: len(windows) // 2]
            ),
        )
    restarted_warehouse = Warehouse(landing.spark, root)
    load_pending(landing, restarted_warehouse)
    return restarted_warehouse
