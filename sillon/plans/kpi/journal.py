"""Run journal for retrying an interrupted load from its original starting state.

The watermark (``mark``) is the latest date in the KPI table. A run that fails mid-write has already
advanced it, so a retry that recomputed it would skip the unwritten rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime

from sillon.plans.kpi.summary import run_stamp
from sillon.sources.folders import Location


@dataclass(frozen=True)
class RunStart:
    """Starting state of a run: its timestamp, its exclusive watermark and the table's initial row count."""

    run_ts: datetime
    mark: date | None
    rows_before: int


@dataclass(frozen=True)
class Journal:
    """Tracks attempts with ``<number>-<stamp>.started`` and ``.finished`` marker files. Assumes no concurrent loads."""

    folder: Location

    def _attempts(self, suffix: str) -> list[str]:
        return [
            name.removesuffix(suffix)
            for name in self.folder.names()
            if name.endswith(suffix)
        ]

    def _start_of(self, attempt: str) -> RunStart:
        entry = json.loads(self.folder.read_note(f"{attempt}.started"))
        watermark = entry["mark"] and date.fromisoformat(entry["mark"])
        return RunStart(
            datetime.fromisoformat(entry["run_ts"]), watermark, entry["rows_before"]
        )

    def start_to_resume(self, run_ts: datetime) -> RunStart | None:
        """Return the lowest-watermark state among prior attempts at ``run_ts`` and the last attempt, if unfinished."""
        attempts = self._attempts(".started")
        unfinished = [
            attempt
            for attempt in attempts[-1:]
            if not (self.folder / f"{attempt}.finished").exists()
        ]
        same_run = [
            attempt for attempt in attempts if attempt.endswith(run_stamp(run_ts))
        ]
        return min(
            map(self._start_of, unfinished + same_run),
            key=lambda start: start.mark or date.min,
            default=None,
        )

    def record_start(self, start: RunStart) -> str:
        """Record the start of a new attempt and return its name."""
        attempt = f"{len(self._attempts('.started')):06d}-{run_stamp(start.run_ts)}"
        self.folder.write_note(
            f"{attempt}.started", json.dumps(vars(start), default=str)
        )
        return attempt

    def record_finish(self, attempt: str, last_day: date | None) -> None:
        self.folder.write_note(f"{attempt}.finished", str(last_day or date.min))

    def stamps_reaching_past(self, watermark: date | None) -> set[str]:
        """Return the stamps of runs whose reports may contain dates after ``watermark``."""
        cutoff = str(watermark or date.min)
        unaffected = {
            name
            for name in self._attempts(".finished")
            if self.folder.read_note(f"{name}.finished") <= cutoff
        }
        return {
            name.partition("-")[2]
            for name in self._attempts(".started")
            if name not in unaffected
        }
