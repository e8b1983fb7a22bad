"""Test the archive that a refresh writes to the serving store."""

import gzip

from playlytics.plans.archive import archive_history
from playlytics.plans.refresh import ServingStore, refresh_serving_tables
from playlytics.sources.snapshot import Snapshot
from tests.builders import read_output_lines


def test_refresh_writes_gzipped_archive_preserving_line_order(spark, odd, tmp_path):
    snapshot = Snapshot(spark, odd)
    row_counts = dict(
        refresh_serving_tables(
            snapshot, ServingStore(spark, f"{tmp_path}/store")
        ).collect()
    )
    report = archive_history(snapshot.history(), f"{tmp_path}/plain")

    compressed = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("store/archive/part-*"))
    )
    assert gzip.decompress(compressed).decode().split("\n")[:-1] == read_output_lines(
        tmp_path / "plain"
    )
    assert row_counts["archive"] == report.lines_written > 0
