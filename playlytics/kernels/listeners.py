"""Pre-aggregation and update functions for per-listener streaming state in Spark's state store."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def to_session_spans(
    gap: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate plays into one span per listener and ``gap``-second time bucket.

    A listener's plays within one bucket always belong to the same session.
    """
    for batch in batches:
        buckets = batch.assign(period=batch["second"] // max(gap, 1)).groupby(
            ["user_id", "period"], as_index=False
        )
        yield buckets["second"].agg(started="min", ended="max", plays="count").drop(
            columns="period"
        )


def update_sessions(
    gap: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge spans into a listener's sessions and yield the changed sessions.

    Sessions superseded by a merge are emitted as tombstones with zero plays.
    """
    starts, ends, counts = map(list, state.getOption or ([], [], []))
    updates = {}
    for batch in batches:
        for start, end, plays in zip(
            *[batch[name].tolist() for name in ("started", "ended", "plays")]
        ):
            to_merge = slice(
                bisect_left(ends, start - gap), bisect_right(starts, end + gap)
            )
            updates |= {old_start: (old_start, 0) for old_start in starts[to_merge]}
            start, end, plays = (
                min([start, *starts[to_merge]]),
                max([end, *ends[to_merge]]),
                plays + sum(counts[to_merge]),
            )
            starts[to_merge], ends[to_merge], counts[to_merge] = [start], [end], [plays]
            updates[start] = end, plays
    state.update((starts, ends, counts))
    rows = [(*key, start, *values) for start, values in updates.items()]
    yield pd.DataFrame(rows, columns=["user_id", "started", "ended", "plays"])


def latest_plays(n: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch and keep the latest ``n`` plays per listener."""
    for batch in batches:
        sorted_plays = batch.drop_duplicates().sort_values(
            ["played_at", "track_key"], ascending=[False, True]
        )
        yield sorted_plays.groupby("user_id").head(n)


def update_latest(
    n: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new plays into a listener's latest ``n`` plays and yield the listener's updated row."""
    latest = list(zip(*(state.getOption or ())))
    for batch in batches:
        distinct_plays = sorted({*latest, *zip(batch["played_at"], batch["track_key"])})
        latest = sorted(distinct_plays, key=lambda play: play[0], reverse=True)[:n]
    timestamps, tracks = map(list, zip(*latest))
    state.update((timestamps, tracks))
    columns = ["user_id", "last_played_at", "recent_tracks", "recent_times"]
    yield pd.DataFrame([(*key, timestamps[0], tracks, timestamps)], columns=columns)


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count plays per listener and track within each batch."""
    for batch in batches:
        counts = Counter(zip(batch["user_id"], batch["track_key"]))
        yield pd.DataFrame(
            [(*pair, n) for pair, n in counts.items()],
            columns=["user_id", "track_key", "plays"],
        )


def update_heard(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a listener's play counts per track, and yield all of them if any input row is ``streamed``."""
    play_counts = Counter(dict(zip(*(state.getOption or ()))))
    has_streamed_plays = False
    for batch in batches:
        has_streamed_plays |= batch["streamed"].any()
        for track, plays in zip(batch["track_key"], batch["plays"].tolist()):
            play_counts[track] += plays
    tracks = list(play_counts)
    plays = list(play_counts.values())
    state.update((tracks, plays))
    if has_streamed_plays:
        yield pd.DataFrame({"user_id": key[0], "track_key": tracks, "plays": plays})
