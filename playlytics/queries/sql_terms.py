"""DuckDB SQL fragments shared by the queries."""

# Unicode's White_Space characters and the separators U+001C to U+001F, as the body of a regex character class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TIME_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"
ARTIST = "lower(trim(artist_name, ' '))"


def has_text(column: str) -> str:
    """Build a predicate that checks whether the column contains a non-whitespace character."""
    return f"coalesce(regexp_matches({column}, '[^{WHITE_SPACE}]'), false)"


def valid_time(column: str) -> str:
    """Build an expression that strictly parses the column as a timestamp, yielding null if it is invalid."""
    parsed = f"try_strptime({column}, {TIME_FORMAT})"
    return f"(CASE WHEN strftime({parsed}, {TIME_FORMAT}) = {column} AND year({parsed}) > 0 THEN {parsed} END)"


def utc(column: str) -> str:
    """Build an expression that converts the column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def _normalize_text(column: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({column}, '')), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"


HAS_DISPLAY_NAMES = f"({has_text('artist_name')} AND {has_text('track_name')} AND {has_text('track_key')})"
TRACK_KEY = (
    f"({_normalize_text('artist_name')} || '||' || {_normalize_text('track_name')})"
)

RAW_PLAYS = """(
    SELECT line_no, f[1] AS user_id, f[2] AS played_at, f[3] AS artist_id, f[4] AS artist_name,
           f[5] AS track_id, f[6] AS track_name
    FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM raw_log) WHERE len(f) = 6)"""

RAW_USERS = """(
    SELECT split_part(line, chr(9), 1) AS user_id, count(*) AS plays
    FROM raw_log WHERE contains(line, chr(9)) GROUP BY 1)"""

COHORT = f"(SELECT * FROM {RAW_USERS} WHERE plays >= 1000 ORDER BY md5('42:' || user_id) LIMIT 100)"

PLAY_PROJECTION = """
    nullif(f[1], '') AS user_id, nullif(f[2], '') AS played_at, nullif(f[3], '') AS artist_id,
    nullif(f[4], '') AS artist_name, nullif(f[5], '') AS track_id, nullif(f[6], '') AS track_name,
    nullif(f[7], '') AS track_key"""

LIVE_FIELDS = "(SELECT line_no, line, string_split(line, chr(9)) AS f FROM live_lines)"
LIVE_PLAYS = (
    f"(SELECT line_no AS seq, {PLAY_PROJECTION} FROM {LIVE_FIELDS} WHERE len(f) = 7)"
)

ALL_PLAYS = f"""(
    SELECT 'history' AS source, * FROM play_history UNION ALL BY NAME
    SELECT 'live' AS source, * FROM {LIVE_PLAYS})"""

TIMED_PLAYS = (
    f"(SELECT *, {valid_time('played_at')} AS t FROM play_history WHERE t IS NOT NULL)"
)

ARTIST_LISTENERS = f"""(
    SELECT {ARTIST} AS artist, user_id, count(*) AS plays
    FROM play_history WHERE user_id IS NOT NULL AND {ARTIST} <> '' GROUP BY 1, 2)"""

USER_TRACK_COUNTS = """(
    SELECT user_id, track_key, count(*) AS plays, count(*) OVER (PARTITION BY track_key) AS listeners
    FROM play_history WHERE user_id <> '' AND track_key <> '' GROUP BY 1, 2)"""

RATED_PAIRS = f"(SELECT * FROM {USER_TRACK_COUNTS} WHERE listeners >= 2)"

LABELS = """(
    SELECT track_key, artist_name, track_name FROM play_history
    QUALIFY row_number() OVER (PARTITION BY track_key ORDER BY seq) = 1)"""

STORED_CATALOG = f"""(
    SELECT doc ->> '_id' AS track_key, doc ->> 'artist_name' AS artist_name, doc ->> 'track_name' AS track_name
    FROM (SELECT line_no, try_cast(regexp_replace(line, '^,', '') AS JSON) AS doc FROM catalog_lines)
    WHERE json_type(doc, '_id') = 'VARCHAR' AND {has_text("(doc ->> '_id')")}
    QUALIFY row_number() OVER (PARTITION BY (doc ->> '_id') ORDER BY line_no) = 1)"""

MESSAGES = f"""(
    SELECT message_id, {utc('arrived_at')} AS arrived, doc IS NOT NULL AS readable,
           doc ->> 'user_id' AS user_id, doc ->> 'played_at' AS played_at, doc ->> 'sent_at' AS sent_at,
           doc ->> 'artist_name' AS artist_name, doc ->> 'track_name' AS track_name,
           doc ->> 'track_key' AS track_key, {valid_time("(doc ->> 'sent_at')")} AS send_time
    FROM (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
          FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS parsed FROM play_messages)))"""

# One row per message and five-minute sliding window containing it. Messages without a send time are excluded.
WINDOWED_MESSAGES = f"""(
    SELECT *, date_trunc('minute', send_time) - to_minutes(unnest(range(5))) AS opens
    FROM {MESSAGES} WHERE send_time IS NOT NULL)"""


def moves(item_expr: str) -> str:
    """Build a subquery counting ``item_expr`` changes between a user's consecutive plays at most 30 minutes apart."""
    return f"""(
    SELECT source, target, count(*) AS weight
    FROM (SELECT lag({item_expr}) OVER w AS source, {item_expr} AS target, epoch(t) - epoch(lag(t) OVER w) AS pause
          FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL AND {item_expr} IS NOT NULL
          WINDOW w AS (PARTITION BY user_id ORDER BY t, seq))
    WHERE source <> target AND pause <= 1800 GROUP BY 1, 2)"""


def numbered_sessions(plays_sql: str) -> str:
    """Build a subquery that sessionizes plays by their timestamp ``t``, adding a per-user ``session_no``."""
    return f"""(
    SELECT *, sum(opens_session) OVER (PARTITION BY user_id ORDER BY t)::BIGINT AS session_no
    FROM (SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER (PARTITION BY user_id ORDER BY t)) > 1800, true)::INT
                    AS opens_session
          FROM {plays_sql} WHERE user_id IS NOT NULL AND t IS NOT NULL))"""
