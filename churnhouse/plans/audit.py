"""Run job stages with audit logging so that runs can be inspected and resumed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.errors import ChurnhouseError
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.sources.lakehouse import Lakehouse

# A job step that returns its input and output row counts.
Stage = Callable[[], tuple[int, int]]
# A hook called with the stage name before each stage. It raises to abort the run, e.g. when a deadline has passed.
StageGate = Callable[[str], None]

_AUDIT_SCHEMA = (
    "run_id string, stage_no int, stage_name string, rows_in long, rows_out long, "
    "stage_status string, error_text string, started_at timestamp, finished_at timestamp"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run."""

    run_id: str
    failed_stage: str | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether every stage completed successfully."""
        return self.error is None

    def raise_on_failure(self) -> RunResult:
        """Raise ``ChurnhouseError`` if the run failed; otherwise return this result."""
        if self.error:
            raise ChurnhouseError(
                f"Run {self.run_id} failed in {self.failed_stage}: {self.error}"
            ) from self.error
        return self


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_stages(
    lake: Lakehouse,
    run_id: str,
    stages: Mapping[str, Stage],
    gate: StageGate | None = None,
) -> RunResult:
    """Run the stages in order, append an audit row for each, and stop at the first failure.

    Reusing the latest run's ID resumes that run and skips its completed stages. The ID of a fully completed run is
    rejected, because new input would be skipped or mixed with the earlier input.
    """
    completed_stages = _get_completed_stages(lake, run_id, last_stage=list(stages)[-1])
    for stage_no, (name, stage) in enumerate(stages.items(), start=1):
        if name in completed_stages:
            log.info("Run %s resumes after stage %s", run_id, name)
            continue
        started_at, stage_error = datetime.now(UTC), None
        try:
            if gate:
                gate(name)
            outcome = (*stage(), "success", None)
        except Exception as error:
            stage_error = error
            outcome = (None, None, "failed", f"{type(error).__name__}: {error}")
        audit_record = (run_id, stage_no, name, *outcome, started_at, datetime.now(UTC))
        lake.append(
            tables.RUN_AUDIT,
            create_local_dataframe(lake.spark, [audit_record], _AUDIT_SCHEMA),
        )
        if stage_error:
            log.error("Run %s failed in stage %s: %s", run_id, name, stage_error)
            return RunResult(run_id, name, stage_error)
    return RunResult(run_id)


def read_run_audit(lake: Lakehouse, run_id: str) -> DataFrame:
    """Return the audit rows for all attempts of a run."""
    return lake.read(tables.RUN_AUDIT).filter(F.col("run_id") == run_id).drop("run_id")


def _get_completed_stages(lake: Lakehouse, run_id: str, last_stage: str) -> set[str]:
    """Return the run's successful stages whose output is still current because no other run has executed since."""
    if not lake.exists(tables.RUN_AUDIT):
        return set()
    latest_start = F.max(F.unix_micros("started_at"))
    successful_df = read_run_audit(lake, run_id).filter(
        F.col("stage_status") == "success"
    )
    start_by_stage = dict(
        successful_df.groupBy("stage_name").agg(latest_start).collect()
    )
    if last_stage in start_by_stage:
        raise ChurnhouseError(
            f"Run {run_id} has already finished; give the next run a new id"
        )
    latest_other_start = (
        lake.read(tables.RUN_AUDIT)
        .filter(F.col("run_id") != run_id)
        .agg(latest_start)
        .first()[0]
        or 0
    )
    return {
        name
        for name, started_at in start_by_stage.items()
        if started_at > latest_other_start
    }
