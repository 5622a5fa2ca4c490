"""Load-step audit: one row per step of a load with its table, outcome and details.

Row counts are taken with ``DataFrame.observe`` while the step's own write
runs, so auditing adds no extra pass over the data.  The audit rows of a run
are published as that run's batch of the audit table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattwise.sources.sinks import publish_batch

AUDIT_SCHEMA = ("step_name string, table_name string, issue_type string, issue_details string, "
                "row_count bigint, logged_at timestamp_ntz")

# Steps whose rows are findings (a non-empty result is an issue to report).
FINDING_STEPS = ("null_check", "duplicate_check", "range_and_date_check")


class StepAudit:
    """Collects audit rows for the steps of one run."""

    def __init__(self, spark: SparkSession, run_ts: dt.datetime):
        self.spark = spark
        self.run_ts = run_ts
        self.rows: list[tuple] = []
        self._pending: dict[str, Observation] = {}

    def watch(self, step: str, df: DataFrame) -> DataFrame:
        """Attach a row-count observation to the frame a step is about to write."""
        obs = Observation(step)
        self._pending[step] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def record(self, step: str, table: str, written: DataFrame | None = None) -> None:
        if step in self._pending:
            n = int(self._pending.pop(step).get["rows"])
        else:
            n = written.count() if written is not None else 0
        self.record_count(step, table, n)

    def record_count(self, step: str, table: str, n: int) -> None:
        """Record a step whose row count is already known."""
        if step in FINDING_STEPS:
            issue = "ROWS_FLAGGED" if n else "OK"
            details = f"{n} rows logged to {table}"
        else:
            issue = "OK" if n else "EMPTY"
            details = f"{n} rows written to {table}"
        self.rows.append((step, table, issue, details, n, self.run_ts))

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def publish(self, table_root: str, batch_id: int) -> DataFrame:
        return publish_batch(self.frame(), table_root, batch_id)
