"""Arithmetic on TIMESTAMP_NTZ values that is independent of the session time zone.

Casts to `timestamp` and `timestampdiff` depend on the session time zone. Subtraction and intervals do not.
"""

from collections.abc import Iterable
from datetime import datetime, timezone

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
NOW = f"({EPOCH} + INTERVAL '0.000001' SECOND * unix_micros(current_timestamp()))"

RunTime = datetime | None


def seconds_between(start: str, end: str) -> str:
    return f"double(cast(({end}) - ({start}) AS DECIMAL(18, 6)))"


def hours_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / 3600)"


def epoch_seconds(timestamp: str) -> str:
    return seconds_between(EPOCH, timestamp)


def add_hours(timestamp: str, hours: int | str) -> str:
    return f"({timestamp} + INTERVAL '1' HOUR * ({hours}))"


def parse_run_time(run: datetime | str) -> datetime:
    """Convert a run given as a datetime or ISO 8601 string to a naive UTC datetime."""
    run_time = datetime.fromisoformat(run) if isinstance(run, str) else run
    return (
        run_time.astimezone(timezone.utc).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )


def in_runs(runs: Iterable[RunTime | str]) -> str:
    """Build a predicate matching rows of the given runs. `None` matches rows with a null basetime."""
    runs = list(runs)
    literals = ", ".join(
        f"TIMESTAMP_NTZ'{parse_run_time(run).isoformat()}'"
        for run in runs
        if run is not None
    )
    predicate = f"basetime IN ({literals})" if literals else "false"
    return f"({predicate} OR basetime IS NULL)" if None in runs else predicate
