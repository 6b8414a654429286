"""Stateful streaming logic that decides when to release a storm's pending messages as an edition.

Times are integer microseconds. The state holds a few scalars and the missing members, so its size does not grow with
the number of messages.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = (
    "edition_no int, due long, reason string, n_waiting long, missing array<int>"
)
EDITION_SCHEMA = "run long, sid string, edition_no int, released long, reason string, n_messages long"


def release_editions(
    storm: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    wait: int,
    ensemble_size: int,
) -> Iterator[pd.DataFrame]:
    """Process a storm's new messages in (`received`, `member`) order and yield the editions due before the watermark.

    An edition stays open at its exact deadline, since more messages with that timestamp may follow. A late message is
    treated as received at the watermark.
    """
    edition_no, deadline, reason, n_pending, missing_members = (
        state.get if state.exists else (0, 0, "", 0, None)
    )
    missing_members = set(
        range(1, ensemble_size + 1) if missing_members is None else missing_members
    )
    watermark = 1000 * state.getCurrentWatermarkMs()
    editions = []
    message_batches = (
        zip(batch["received"].tolist(), batch["member"].tolist()) for batch in batches
    )
    for event_time, member in sorted(
        (max(received, watermark), member)
        for batch in message_batches
        for received, member in batch
    ):
        if n_pending and deadline < event_time:
            editions.append((*storm, edition_no, deadline, reason, n_pending))
            n_pending = 0
        if not n_pending:
            edition_no = edition_no + 1
            deadline = event_time + wait
            reason = "timeout"
        if missing_members == {member}:
            deadline, reason = event_time, "complete"
        missing_members.discard(member)
        n_pending += 1
    if n_pending and deadline < watermark:
        editions.append((*storm, edition_no, deadline, reason, n_pending))
        n_pending = 0

    state.update((edition_no, deadline, reason, n_pending, sorted(missing_members)))
    if n_pending:
        state.setTimeoutTimestamp(deadline // 1000)
    if editions:
        yield pd.DataFrame(editions, columns=EDITION_SCHEMA.split()[::2], dtype=object)
