"""Jobs that write updated playlists.

Each job leaves its inputs unchanged and overwrites a target table, which must differ from the source.
This makes the jobs idempotent: rerunning after a success or an interruption produces the same state.
"""

from pyspark.sql import DataFrame

from playlytics.operators import playlists
from playlytics.sources.tables import Table
from playlytics.workspace import scratch_scope


@scratch_scope()
def apply_playlist_commands(source: Table, commands: DataFrame, target: Table) -> None:
    """Apply a log of inserts, appends and deletes to the playlists and write the result to ``target``."""
    target.replace(
        playlists.apply_commands(_read_initial_state(source, target), commands)
    )


def extend_playlists(source: Table, recommendations: Table, target: Table) -> None:
    """Add one track from its owner's stored recommendations to each playlist and write the result to ``target``."""
    target.replace(
        playlists.extend_playlists(
            _read_initial_state(source, target), recommendations.read()
        )
    )


def _read_initial_state(source: Table, target: Table) -> DataFrame:
    if source.address == target.address:
        raise ValueError(
            "The new playlists must go to another table than the one they start from"
        )
    return source.read()
