"""Audit ledger for scoring runs, stored as a directory with one JSON record per run."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from geoevents.filesystem import FileSystem
from geoevents.schemas import CODE_VERSION_MARKER, SCORE_RUNS
from geoevents.sinks.tables import Table


class RunLedger:
    """Records each run's start and end time, inputs, outputs, row counts and status."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    @classmethod
    def of_table(cls, table: Table) -> RunLedger:
        """Return the ledger for a score table, stored in the sibling `runs` directory."""
        parent = (
            FileSystem(table.spark, table.path).qualified(table.path).rpartition("/")[0]
        )
        return cls(table.spark, f"{parent}/runs")

    def read(self) -> DataFrame:
        return self._spark.read.schema(SCORE_RUNS).json(self._folder)

    def has_succeeded(self, run_id: str) -> bool:
        entry = self._files.read_json(self._entry_path(run_id))
        return entry is not None and entry["status"] == "SUCCESS"

    @contextmanager
    def run(
        self,
        run_id: str,
        inputs: Sequence[str],
        outputs: Sequence[str],
        code_version: str,
    ) -> Iterator[dict[str, int]]:
        """Record the `with` block as a run, yielding a dict for the caller to fill with row counts.

        The status is RUNNING inside the block, then SUCCESS or FAILED. Reusing a `run_id` overwrites its entry.
        """
        row_counts: dict[str, int] = {}
        entry = {
            "run_id": run_id,
            "started_at": _utc_now_iso(),
            "inputs": ",".join(inputs) + CODE_VERSION_MARKER + code_version,
            "outputs": ",".join(outputs),
        }
        self._store({**entry, "status": "RUNNING"})
        status = "FAILED"
        try:
            yield row_counts
            status = "SUCCESS"
        finally:
            outcome = {
                "ended_at": _utc_now_iso(),
                "status": status,
                "row_counts": json.dumps(row_counts),
            }
            self._store({**entry, **outcome})

    def _store(self, entry: dict[str, Any]) -> None:
        self._files.write_text(
            self._entry_path(entry["run_id"]), json.dumps(entry) + "\n"
        )

    def _entry_path(self, run_id: str) -> str:
        return f"{self._folder}/{run_file_name(run_id)}.json"


def run_file_name(run_id: str) -> str:
    """Return a path-safe file or directory name for a run by percent-encoding its ID."""
    return f"run-{quote(run_id, safe='')}"


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
