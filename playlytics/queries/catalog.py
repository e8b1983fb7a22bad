"""Queries for the catalog and track entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import catalog, identity
from playlytics.operators.lines import split_plays
from playlytics.plans import catalog as jobs
from playlytics.queries import sql_terms as terms
from playlytics.session import run_concurrently
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from playlytics.workspace import scratch_folder, scratch_scope


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, export and store the catalog from the history and live files, keeping each track's first spelling."""
    snapshot = Snapshot(spark, data_dir)
    table = scratch_table(spark)
    with scratch_scope():
        history_path, live_path = run_concurrently(
            snapshot.history_files, lambda: snapshot.line_files("live_lines")
        )
        jobs.build_catalog(
            spark, history_path, live_path, table, f"{scratch_folder(spark)}/export"
        )
    return table.read()


BUILD_CATALOG_SQL = f"""
SELECT track_key, artist_name, track_name FROM {terms.ALL_PLAYS} WHERE {terms.HAS_DISPLAY_NAMES}
QUALIFY row_number() OVER (PARTITION BY track_key ORDER BY source, seq) = 1
"""


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines read, lines skipped and cumulative catalog size for each source of a catalog build."""
    snapshot = Snapshot(spark, data_dir)
    live = split_plays(snapshot.table("live_lines"))
    return catalog.catalog_audit(catalog.source_spellings(snapshot.history(), live))


CATALOG_AUDIT_SQL = f"""
WITH usable AS (SELECT * FROM {terms.ALL_PLAYS} WHERE {terms.HAS_DISPLAY_NAMES})
SELECT source, lines_read,
       lines_read - (SELECT count(*) FROM usable WHERE usable.source = sources.source) AS lines_skipped,
       (SELECT count(DISTINCT track_key) FROM usable WHERE usable.source <= sources.source) AS catalog_size
FROM (SELECT 'history' AS source, count(*) AS lines_read FROM play_history
      UNION ALL SELECT 'live', count(*) FROM live_lines) AS sources
"""


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the catalog's JSON export, rejecting malformed documents and duplicate IDs."""
    table = scratch_table(spark)
    with scratch_scope():
        jobs.import_catalog(
            spark, Snapshot(spark, data_dir).line_files("catalog_lines"), table
        )
    return table.read()


IMPORT_CATALOG_SQL = f"SELECT * FROM {terms.STORED_CATALOG}"


def merge_catalog_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog after upserting from live plays: insert new tracks and repair those missing names."""
    snapshot = Snapshot(spark, data_dir)
    table = jobs.open_merged_catalog(spark, scratch_folder(spark))
    jobs.merge_catalog_additions(snapshot.catalog(), snapshot.live_plays(), table)
    return table.read()


MERGE_CATALOG_ADDITIONS_SQL = f"""
WITH offers AS (SELECT * FROM {terms.LIVE_PLAYS} WHERE {terms.HAS_DISPLAY_NAMES}
                QUALIFY row_number() OVER (PARTITION BY track_key ORDER BY seq) = 1),
     decided AS (
         SELECT track_key, s, o,
                CASE WHEN s.track_key IS NULL THEN 'added'
                     WHEN o.track_key IS NULL THEN 'kept'
                     WHEN {terms.has_text('s.artist_name')} AND {terms.has_text('s.track_name')} THEN 'kept'
                     ELSE 'repaired' END AS status
         FROM {terms.STORED_CATALOG} AS s FULL JOIN offers AS o USING (track_key))
SELECT track_key, if(status = 'kept', s.artist_name, o.artist_name) AS artist_name,
       if(status = 'kept', s.track_name, o.track_name) AS track_name, status
FROM decided
"""


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the exported catalog against one rebuilt from the plays, listing added, removed and respelled tracks."""
    snapshot = Snapshot(spark, data_dir)
    rebuilt_df = catalog.build_catalog(
        catalog.source_spellings(snapshot.history(), snapshot.live_plays())
    )
    return catalog.catalog_diff(snapshot.catalog(), rebuilt_df)


CATALOG_DIFF_SQL = f"""
SELECT track_key,
       CASE WHEN old.track_key IS NULL THEN 'added' WHEN new.track_key IS NULL THEN 'removed' ELSE 'respelled' END
           AS change,
       old.artist_name AS old_artist_name, old.track_name AS old_track_name,
       new.artist_name AS new_artist_name, new.track_name AS new_track_name
FROM {terms.STORED_CATALOG} AS old FULL JOIN ({BUILD_CATALOG_SQL}) AS new USING (track_key)
WHERE change <> 'respelled' OR old.artist_name IS DISTINCT FROM new.artist_name
   OR old.track_name IS DISTINCT FROM new.track_name
"""


def track_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's display names, as used in charts and recommendations."""
    return catalog.track_labels(Snapshot(spark, data_dir).history())


TRACK_LABELS_SQL = f"SELECT * FROM {terms.LABELS}"


def track_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks that have multiple spellings, with the most common spelling of each."""
    return catalog.spelling_variants(Snapshot(spark, data_dir).history())


TRACK_SPELLING_VARIANTS_SQL = f"""
SELECT track_key, count(*) OVER track AS spellings, (sum(count(*)) OVER track)::BIGINT AS plays,
       artist_name, track_name, count(*) AS spelling_plays, min(seq) = min(min(seq)) OVER track AS is_first
FROM play_history WHERE {terms.HAS_DISPLAY_NAMES} GROUP BY track_key, artist_name, track_name
WINDOW track AS (PARTITION BY track_key)
QUALIFY spellings > 1 AND row_number() OVER (PARTITION BY track_key ORDER BY count(*) DESC, min(seq)) = 1
"""


def near_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of track keys by the same artist whose titles are within a small edit distance."""
    return identity.near_duplicate_tracks(Snapshot(spark, data_dir).history())


# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
NEAR_DUPLICATE_TRACKS_SQL = """
WITH titles AS (
    SELECT track_key, count(*) AS plays, split_part(track_key, '||', 1) AS artist,
           regexp_extract_all(substr(track_key, length(artist) + 3), '(?s).') AS letters
    FROM play_history WHERE contains(track_key, '||') GROUP BY track_key),
pairs AS (
    SELECT a.track_key AS key_a, b.track_key AS key_b, a.plays AS plays_a, b.plays AS plays_b,
           a.letters AS one, b.letters AS other, list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM titles AS a JOIN titles AS b ON a.artist = b.artist AND a.track_key < b.track_key
    WHERE a.artist <> '' AND least(len(a.letters), len(b.letters)) >= 8
      AND abs(len(a.letters) - len(b.letters)) <= 2)
SELECT key_a, key_b,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))::INT AS distance,
       plays_a, plays_b
FROM pairs WHERE distance <= 2
"""


def track_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track key to a cluster of keys connected by shared track IDs."""
    return identity.identity_clusters(Snapshot(spark, data_dir).history())


TRACK_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
    named AS (SELECT * FROM play_history WHERE {terms.HAS_DISPLAY_NAMES}),
    keys AS (SELECT track_key, count(*) AS plays FROM named GROUP BY 1),
    ids AS (SELECT DISTINCT track_key, track_id FROM named WHERE track_id <> ''),
    links AS (SELECT a.track_key AS near, b.track_key AS far FROM ids AS a JOIN ids AS b USING (track_id)),
    reach AS (SELECT track_key, track_key AS member FROM keys
              UNION SELECT track_key, far FROM reach JOIN links ON member = near)
SELECT own.track_key, own.plays, first(member ORDER BY mate.plays DESC, member) AS canonical_key,
       count(*) AS cluster_keys, sum(mate.plays)::BIGINT AS cluster_plays
FROM reach JOIN keys AS own USING (track_key) JOIN keys AS mate ON mate.track_key = member GROUP BY 1, 2
"""
