"""Export the serving tables as JSON documents for downstream applications."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.frames import union_all
from playlytics.plans.refresh import ServingStore
from playlytics.schemas import APPLICATION_NAMES, STATISTIC_KINDS, resolve_wire_names
from playlytics.session import run_concurrently
from playlytics.sources.document_files import export_arrays, export_lines
from playlytics.sources.tables import as_documents


def export_serving_documents(
    store: ServingStore,
    output_dir: str,
    wire_names: Mapping[str, str] = APPLICATION_NAMES,
) -> DataFrame:
    """Overwrite ``<output_dir>/<table>.json`` for all five serving tables and verify that each round-trips.

    ``wire_names`` renames the fields of every table and the statistic kinds. Each table's key becomes
    its ``_id``. The catalog is written as JSON arrays and the other tables as JSON Lines. Returns the
    ``table_name`` and the text of each ``document``, read back from the export.
    """
    stats_df = store.history_stats.read().replace(
        resolve_wire_names(STATISTIC_KINDS, wire_names), subset=["kind"]
    )
    export_specs = {
        "catalog": (export_arrays, store.catalog.read(), ["track_key"]),
        "playlists": (export_lines, store.playlists.read(), ["playlist_id"]),
        # Drop the _id that a document store generates for keyless rows; it is meaningless outside that store.
        "history_stats": (export_lines, stats_df.drop("_id"), []),
        "live_counts": (
            export_lines,
            store.live_counts.read(),
            ["window_start", "track_key"],
        ),
        "recommendations": (export_lines, store.recommendations.read(), ["user_id"]),
    }
    jobs = [
        partial(
            export_fn,
            as_documents(df, key_cols, wire_names),
            f"{output_dir}/{name}.json",
        )
        for name, (export_fn, df, key_cols) in export_specs.items()
    ]
    exported = zip(export_specs, run_concurrently(*jobs))
    return union_all(
        *[
            documents.select(F.lit(name).alias("table_name"), "document")
            for name, documents in exported
        ]
    )
