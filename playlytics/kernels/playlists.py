"""Per-playlist streaming state in Spark's state store, and the function that updates it for each micro-batch."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def update_playlist(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new commands into the state, and emit the ``opening`` insert, if any, and the tracks ``added`` after it.

    Commands before the latest delete are evicted, since no late-arriving data can make them relevant again.
    """
    retained = set(zip(*(state.getOption or ())))
    last_delete_id = max(
        (command_id for command_id, op, _ in retained if op == "delete"),
        default=-float("inf"),
    )
    for batch in batches:
        commands = list(
            zip(*[batch[name].tolist() for name in ("command_id", "op", "detail")])
        )
        if delete_ids := [
            command_id
            for command_id, op, _ in commands
            if op == "delete" and command_id > last_delete_id
        ]:
            last_delete_id = max(delete_ids)
            commands, retained = [*commands, *retained], set()
        retained.update(command for command in commands if command[0] >= last_delete_id)
    command_ids, ops, details = map(list, zip(*sorted(retained)))
    state.update((command_ids, ops, details))

    first_insert, appended_tracks = None, []
    for op, detail in zip(ops, details):
        if op == "insert" and first_insert is None:
            first_insert = detail
        elif op == "append" and first_insert is not None:
            appended_tracks.append(detail)
    yield pd.DataFrame(
        [(*key, first_insert, appended_tracks)],
        columns=["playlist_id", "opening", "added"],
    )
