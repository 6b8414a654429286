import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from galecast.kernels.editions import release_editions
from galecast.sources.store import Store
from tests.rows import at, make_fix, make_message, table, collect_sorted_tuples


class FakeGroupState:
    """Test double for Spark's GroupState for a single grouping key."""

    def __init__(self):
        self.get = None
        self.exists = False
        self.clock_ms = 0
        self.timeout_ms = None

    def update(self, value):
        self.get, self.exists, self.timeout_ms = value, True, None

    def getCurrentWatermarkMs(self):
        return self.clock_ms

    def setTimeoutTimestamp(self, timestamp_ms):
        assert timestamp_ms >= self.clock_ms
        self.timeout_ms = timestamp_ms


def reference_editions(
    arrivals: list[tuple[int, int]], wait: int, ensemble_size: int
) -> list[tuple]:
    """Compute a storm's expected editions from its complete list of message arrivals."""
    first_arrivals = [
        min((time for time, member in arrivals if member == n), default=None)
        for n in range(1, ensemble_size + 1)
    ]
    complete_at, pending, editions = (
        None if None in first_arrivals else max(first_arrivals),
        [time for time, _ in arrivals],
        [],
    )
    while pending:
        completes_in_window = (
            complete_at is not None
            and min(pending) <= complete_at <= min(pending) + wait
        )
        release_time, reason = (
            (complete_at, "complete")
            if completes_in_window
            else (min(pending) + wait, "timeout")
        )
        editions.append(
            (
                len(editions) + 1,
                release_time,
                reason,
                sum(time <= release_time for time in pending),
            )
        )
        pending = [time for time in pending if time > release_time]
    return editions


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 4), st.booleans()), min_size=1
    )
)
def test_editions_are_independent_of_micro_batch_boundaries(events):
    events, state, actual, batch_rows = (
        sorted((500 * time, *rest) for time, *rest in events),
        FakeGroupState(),
        [],
        [],
    )

    def process_batch(rows):
        batch_pdf = pd.DataFrame(rows[::-1], columns=["received", "member"])
        for released_pdf in release_editions(
            (0, "01L"), [batch_pdf], state, wait=1500, ensemble_size=3
        ):
            actual.extend(tuple(row[2:]) for row in released_pdf.to_numpy())

    for position, (time, member, ends_batch) in enumerate(events, start=1):
        batch_rows.append((time, member))
        if ends_batch or position == len(events):
            process_batch(batch_rows)
            batch_rows, state.clock_ms = [], (
                time // 1000 if position < len(events) else 100
            )
            if state.timeout_ms is not None and state.timeout_ms < state.clock_ms:
                process_batch([])
    assert actual == reference_editions([row[:2] for row in events], 1500, 3)


def make_track_message(
    message_id: int,
    received_hours: float,
    ensemble_no: int,
    sid: str | None = "01L",
    lat: float = 15.0,
) -> dict:
    return make_message(
        message_id,
        [make_fix(0, 10.0, lat), make_fix(6, 10.5, lat)],
        sid,
        ensemble_no,
        received_at=at(received_hours),
    )


def seed_single_cell_grid(store: Store) -> Store:
    with store.change() as txn:
        txn.append("grid_cells", table(store.spark, "grid_cells", [(1, 10.2, 15.4)]))
    return store
