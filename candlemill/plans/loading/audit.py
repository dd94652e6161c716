"""Sequential stage execution with checkpointing and audit logging to the run log."""

from __future__ import annotations

import socket
import time
import traceback
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa

from candlemill.functions.dates import utc_now
from candlemill.operators.edits import next_id
from candlemill.sources.warehouse import TableSlice, Transaction, Warehouse
from candlemill.tables import RUN_LOG

# Run log rows for one attempt, keyed by stage name; the job-level row uses the key None.
LogRowsByStage = dict[str | None, dict[str, Any]]


class StageResult(NamedTuple):
    """Record counts and optional error reported by a stage.

    Attributes:
        refusal: Error that fails the job while still allowing the stage's output to be committed.
    """

    read: int = 0
    inserted: int = 0
    rejected: int = 0
    refusal: Exception | None = None


class AuditedRun:
    """One attempt at a run, resuming from the checkpoint if its last attempt was incomplete.

    The job and each stage are logged as RUNNING before they start, and the same rows are updated
    when they end, so a killed attempt leaves RUNNING rows behind. A stage's output, final log row
    and checkpoint are committed atomically, so a crash at any point neither loses a completed
    stage nor duplicates the rows it appended.

    Attributes:
        finished: Result of each stage completed in this attempt or an earlier one.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, run_id: str):
        self.warehouse = warehouse
        self.job_name = job_name
        self.run_id = run_id
        state = warehouse.mark(job_name) or {}
        if state.get("run_id") != run_id or state.get("is_complete", True):
            state = {"attempt": 0, "finished": {}}
        self.attempt: int = state["attempt"] + 1
        self.finished = {
            name: StageResult(*counts) for name, counts in state["finished"].items()
        }
        self._first_id = next_id(warehouse.read_or_empty(RUN_LOG), "execution_id")
        self._began = utc_now(), time.monotonic()
        self._versions = TableSlice(warehouse, RUN_LOG, [])

    def run(
        self,
        stages: Mapping[str, Callable[[Transaction], StageResult]],
        on_stage_start: Callable[[str], None] | None = None,
    ) -> None:
        """Run the pending stages, calling ``on_stage_start`` with each name as the stage begins."""
        pending = [name for name in stages if name not in self.finished]
        rows = self._started({}, None)
        with self.warehouse.release() as txn:
            rows = self._moved_on(rows, pending[0] if pending else None, self.finished)
            self._save(txn, rows, self.finished)

        for name, next_stage in pairwise([*pending, None]):
            try:
                if on_stage_start:
                    on_stage_start(name)
                with self.warehouse.release() as txn:
                    result = stages[name](txn)
                    updated_rows, finished = (
                        self._ended(rows, name, result),
                        self.finished,
                    )
                    if result.refusal:
                        updated_rows = self._ended(updated_rows, None, result)
                    else:
                        finished = {**finished, name: result}
                        updated_rows = self._moved_on(
                            updated_rows, next_stage, finished
                        )
                    self._save(txn, updated_rows, finished)
            except Exception as error:
                failure = StageResult(refusal=error)
                with self.warehouse.release() as txn:
                    updated_rows = self._ended(
                        self._ended(rows, name, failure), None, failure
                    )
                    self._save(txn, updated_rows, self.finished)
                raise
            if result.refusal:
                raise result.refusal
            rows, self.finished = updated_rows, finished

    def _moved_on(
        self,
        rows: LogRowsByStage,
        next_stage: str | None,
        finished: Mapping[str, StageResult],
    ) -> LogRowsByStage:
        """Start the next stage, or end the job with its read, loaded and rejected counts."""
        if next_stage:
            return self._started(rows, next_stage)
        first_result, *_ = results = list(finished.values())
        loaded = finished.get("load", results[-1]).inserted
        rejected = sum(result.rejected for result in results)
        return self._ended(rows, None, StageResult(first_result.read, loaded, rejected))

    def _started(self, rows: LogRowsByStage, stage: str | None) -> LogRowsByStage:
        now = self._now()
        row = {
            **RUN_LOG.defaults,
            "execution_id": self._first_id + len(rows),
            "job_name": self.job_name,
            "transformation_name": stage,
            "execution_type": "TRANSFORMATION" if stage else "JOB",
            "start_time": now,
            "status": "RUNNING",
            "server_name": socket.gethostname(),
            "created_at": now,
            "run_id": self.run_id,
            "attempt": self.attempt,
        }
        return {**rows, stage: row}

    def _ended(
        self, rows: LogRowsByStage, stage: str | None, result: StageResult
    ) -> LogRowsByStage:
        now, error = self._now(), result.refusal
        updates = {
            "end_time": now,
            "duration_seconds": round(
                (now - rows[stage]["start_time"]).total_seconds()
            ),
            "status": "FAILED" if error else "SUCCESS",
            "records_read": result.read,
            "records_processed": result.read,
            "records_inserted": result.inserted,
            "records_rejected": result.rejected,
            "error_message": error and f"{type(error).__name__}: {error}",
            "error_stacktrace": error and "".join(traceback.format_exception(error)),
        }
        return {**rows, stage: rows[stage] | updates}

    def _save(
        self,
        txn: Transaction,
        rows: LogRowsByStage,
        finished: Mapping[str, StageResult],
    ) -> None:
        """Replace the previous version of this attempt's log rows and update the checkpoint."""
        txn.marks[self.job_name] = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "first_execution_id": self._first_id,
            "finished": {name: result[:3] for name, result in finished.items()},
            "is_complete": rows[None]["status"] == "SUCCESS",
        }
        columns = {
            name: [row.get(name) for row in rows.values()] for name in RUN_LOG.columns
        }
        log_df = self.warehouse.spark.createDataFrame(pa.table(columns), RUN_LOG.ddl)
        written = txn.append(RUN_LOG, log_df.coalesce(1), instead_of=self._versions)
        self._versions.entries.extend(written.entries)

    def _now(self) -> datetime:
        """Return the current time from a monotonic clock, so it never moves backwards."""
        return self._began[0] + timedelta(seconds=time.monotonic() - self._began[1])
