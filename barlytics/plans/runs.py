"""Lifecycle tracking for runs that modify the warehouse: run ID, audit record and status."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from barlytics.schemas import FAILED, SUCCESS
from barlytics.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXTRACT = "extract"
TRANSFORM = "transform"
LOAD = "load"

# Status of an in-progress run. A killed run keeps this status.
RUNNING = "RUNNING"


@dataclass
class Run:
    """State of an in-progress run. The job updates `phase`, the load results and `report`."""

    warehouse: Warehouse
    run_id: int
    run_ts: datetime
    phase: str
    rows_loaded: int = 0
    tickers: DataFrame | None = None
    notes: str = ""
    report: dict[str, object] = field(default_factory=dict)
    started: float = field(default_factory=time.monotonic)

    @property
    def findings(self) -> str:
        """The folder for the run's lists of tickers flagged by quality checks."""
        return self.warehouse.findings_folder(self.run_id)


@contextmanager
def audited_run(warehouse: Warehouse, run_ts: datetime, phase: str) -> Iterator[Run]:
    """Assign a run ID and record the run's outcome, creating the tables if they do not exist.

    On normal exit, the staged data is published. On error, the failure is recorded with its phase
    and re-raised, leaving the tables unchanged.
    """
    warehouse.create_tables()
    run = Run(warehouse, warehouse.next_run_id(), run_ts, phase)
    _record_status(run, RUNNING)
    try:
        yield run
    except Exception as error:
        run.rows_loaded, run.notes = 0, str(error)
        _finish_run(run, FAILED)
        raise
    _finish_run(run, SUCCESS)


def _finish_run(run: Run, status: str) -> None:
    run.warehouse.append_audit(
        run.run_id,
        run.phase,
        run.run_ts,
        status,
        run.notes,
        run.rows_loaded,
        run.tickers,
    )
    _record_status(run, status)
    run.warehouse.update_catalog()
    log.info(
        "Run %d ended with %s in phase %s. %s", run.run_id, status, run.phase, run.notes
    )


def _record_status(run: Run, status: str) -> None:
    run.warehouse.status.add(
        {
            "run_id": run.run_id,
            "run_timestamp": run.run_ts.isoformat(sep=" "),
            "status": status,
            "failed_phase": run.phase if status == FAILED else None,
            "rows_loaded": run.rows_loaded,
            "seconds": round(time.monotonic() - run.started, 2),
            "notes": run.notes,
            "findings": run.findings,
            "report": run.report,
        }
    )
