"""Analyses on a few made-up plays, against results worked out by hand."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from playlytics.queries.directory import discover_queries
from tests.builders import BASE_TIME, make_message
from tests.odd_snapshot import write_snapshot

day = datetime.date.fromisoformat


def plays(*lines: str) -> dict:
    """A history from lines of listener, artist and time in 2009. The artist's one track has their name as key."""
    rows = [
        {
            "user_id": user,
            "artist_name": artist,
            "track_name": "t",
            "track_key": artist.lower(),
            "played_at": time,
        }
        for user, artist, clock in map(str.split, lines)
        for time in [f"2009-{clock}{'01-01T00:00:00'[len(clock) :]}Z"]
    ]
    return {"play_history": [{"seq": seq, **row} for seq, row in enumerate(rows)]}


def make_line_table(name: str, *lines: str) -> dict:
    return {
        name: [{"line_no": number, "line": line} for number, line in enumerate(lines)]
    }


def live(*pairs: str) -> dict:
    return make_line_table(
        "live_lines", *[pair.replace(" ", "\t" * 6) for pair in pairs]
    )


def make_messages(*messages: tuple[int, str, str]) -> dict:
    """Messages from the minute of their arrival, their track and the clock time at which they were sent."""
    return {
        "play_messages": [
            make_message(
                number,
                BASE_TIME + datetime.timedelta(minutes=minute),
                track_key=key,
                sent_at=make_timestamp(clock),
            )
            for number, (minute, key, clock) in enumerate(messages)
        ]
    }


def make_timestamp(clock: str) -> str:
    return f"2025-03-10T{clock}:00Z"


# 5 January 2009 is a Monday.
SESSION_GAP_PLAYS = plays(
    "u a 01-05T23:45:00",
    "u b 01-06T00:15:00",
    "u b 01-06T00:15:00",
    "u c 01-06T00:45:01",
    "u d 13",
)
FAN_PLAYS = plays(
    *["u a 01"] * 5, "u b 01", "v b 01", "w B 01", "v c 01", "w c 01", "w c 01"
)
MULTI_MONTH_PLAYS = plays(
    "u a 01-31", "u a 01-31", "v b 01-25", "v a 03-01", "w c 02-21"
)
RAW_LOG = make_line_table(
    "raw_log",
    *["big\t2009-04-30T23:59:59Z\t\tb\t\tt"] * 998,
    *["big\t2009-05-01T00:00:00Z\t\t C \t\tt", "big\tcut", "no tab"],
    *["small\t\t\ta\t\tt"] * 999,
)
RANDOM_WALK_PLAYS = plays("u a 01", "v a 01", "u x 01", "v x 01", "u y 01", "v y 01")
for start in RANDOM_WALK_PLAYS["play_history"][:2]:
    start["track_key"] = "the quorvels||t"
# With one move from a to the sink b, a's score s becomes 0.075 + 0.425 * (1 - s) in every step.
SOURCE_SCORE = 20 / 57 + (1 / 2 - 20 / 57) * 0.425**20

EXAMPLES = {
    "listening_sessions": (
        SESSION_GAP_PLAYS,
        [
            ("u", 1, "2009-01-05T23:45:00Z", "2009-01-06T00:15:00Z", 3, 2),
            ("u", 2, "2009-01-06T00:45:01Z", "2009-01-06T00:45:01Z", 1, 1),
        ],
    ),
    "account_sharing_signals": (
        plays(
            *[
                "u a 01-05T10:00:00",
                "u b 01-05T10:00:30",
                "u c 01-05T10:00:59",
                "u a 01-05T10:01:00",
            ],
            *["u a 01-06T00", "u a 01-06T01", "u a 01-06T23", "u d 13"],
            *["v a 01-05T10:00:00", "v a 01-05T10:00:00", "v b 01-05T10:00:00"],
        ),
        [("u", 7, 4, 3, 1), ("v", 2, 2, 1, 0)],
    ),
    "next_track_transitions": (
        plays(
            "u a 01-01",
            "u c 01-01T00:30",
            "u a 01-01T01:00:01",
            "u b 01-01T01:00:01",
            "u b 01-01T01:01",
        ),
        [("a", 1, "b", 1, 0.5), ("a", 2, "c", 1, 0.5)],
    ),
    "artist_flow_rank": (
        SESSION_GAP_PLAYS,
        [("a", SOURCE_SCORE, 0, 1), ("b", 1 - SOURCE_SCORE, 1, 0)],
    ),
    "artist_radio": (RANDOM_WALK_PLAYS, [(1, "x", 0.85 / 3), (2, "y", 0.85 / 3)]),
    "track_skip_rates": (
        plays(
            *[
                f"u a 01-01T00:{clock}"
                for clock in ("00:00", "01:59", "03:59", "07:59", "11:59", "16:59")
            ]
        ),
        [("a", 240, 5, 1, 0.2)],
    ),
    "listener_profiles": (
        plays("u b 01-30", "u B 01-31", "u a 02-01", "u a 02-03", "v c 13"),
        [
            ("u", 4, 2, 2, "a", day("2009-01-30"), day("2009-02-03"), 4, 3),
            ("v", 1, 1, 1, "c", None, None, 0, 0),
        ],
    ),
    "weekday_hour_profile": (
        plays("u a 01-05T23", "v a 01-05T23", "u a 01-11T23"),
        [
            (1, 23, 2, 2),
            (7, 23, 1, 1),
            (1, None, 2, 2),
            (7, None, 1, 1),
            (None, 23, 3, 2),
            (None, None, 3, 2),
        ],
    ),
    "monthly_retention": (
        MULTI_MONTH_PLAYS,
        [
            (day("2009-01-01"), 0, 2, 2, 1.0),
            (day("2009-01-01"), 2, 1, 2, 0.5),
            (day("2009-02-01"), 0, 1, 1, 1.0),
        ],
    ),
    "monthly_discovery": (
        MULTI_MONTH_PLAYS,
        [
            (day("2009-01-01"), 3, 2, 2, 2 / 3),
            (day("2009-02-01"), 1, 1, 1, 1.0),
            (day("2009-03-01"), 1, 1, 0, 1.0),
        ],
    ),
    "rolling_active_listeners": (
        MULTI_MONTH_PLAYS,
        [
            (day(f"2009-{date}"), 1, *counts)
            for date, *counts in [("01-25", 1, 1), ("01-31", 2, 2), ("02-21", 1, 3)]
        ]
        + [(day("2009-03-01"), 1, 1, 2)],
    ),
    "weekly_track_chart": (
        plays("u b 01-05", "u a 01-11T23:59:59", "u b 01-12", "u b 01-26"),
        [
            (day("2009-01-05"), 1, "a", 1, None, 1),
            (day("2009-01-05"), 2, "b", 1, None, 1),
            (day("2009-01-12"), 1, "b", 1, 2, 2),
            (day("2009-01-26"), 1, "b", 1, None, 3),
        ],
    ),
    "trending_tracks": (
        plays("u a 01", "u b 01") | live("u a", "u a", "u d", "u c"),
        [(1, "c", 0, 1, 0.0, 2.0), (2, "d", 0, 1, 0.0, 2.0), (3, "a", 1, 2, 2.0, 1.0)],
    ),
    "damped_artist_chart": (
        FAN_PLAYS,
        [
            (1, "b", math.log(8), 3, 2),
            (2, "a", math.log(6), 5, 1),
            (3, "c", math.log(6), 3, 3),
        ],
    ),
    "artist_listener_concentration": (
        FAN_PLAYS,
        [
            ("a", 5, 1, "u", 5, 1.0, 1.0),
            ("b", 3, 3, "u", 1, 1 / 3, 1 / 3),
            ("c", 3, 2, "w", 2, 2 / 3, 5 / 9),
        ],
    ),
    "rating_matrix_summary": (FAN_PLAYS, [("all", 6, 3, 3, 11), ("kept", 5, 3, 2, 6)]),
    "rating_key_index": (
        FAN_PLAYS,
        [
            ("track", "b", 3, 0),
            ("track", "c", 2, 1),
            ("user", "v", 2, 0),
            ("user", "w", 2, 1),
            ("user", "u", 1, 2),
        ],
    ),
    "recommend_by_colistening": (
        plays(
            "u a 01",
            "u b 01",
            *[f"{user} {track} 01" for user in "vw" for track in "abdc"],
            "v e 01",
            "x e 01",
        ),
        [("u", 1, "c", 4, "a"), ("u", 2, "d", 4, "a")],
    ),
    "cold_start_coverage": (
        FAN_PLAYS | live("u a", "u b", "u c", "x b", "x a", "y a", "y z", "y z"),
        [("both_new", 4, 2, 2, 0.5)]
        + [
            (category, 1, 1, 1, 0.125)
            for category in ("heard", "new_track", "new_user", "recommendable")
        ],
    ),
    "track_spelling_variants": (
        plays("u ab 01", "u Ab 01", "u AB 01", "u AB 01", "u Ab 01", "u c 01"),
        [("ab", 3, 5, "Ab", "t", 2, False)],
    ),
    "cohort_summary": (RAW_LOG, [(2, 1, 1, 998, 1)]),
    "cohort_chart_bias": (
        RAW_LOG,
        [("a", 999, 1, 0, None), ("b", 998, 2, 998, 1), ("c", 1, 3, 1, 2)],
    ),
    "resolve_playlist_tracks": (
        FAN_PLAYS
        | make_line_table(
            "catalog_lines",
            ',{"_id": "a", "artist_name": "First"}',
            '{"_id": "a", "artist_name": "Second"}',
        )
        | {
            "playlists": [
                {"playlist_id": "p", "user_id": "u", "tracks": ["a", None, "A"]},
                {"playlist_id": "q"},
            ]
        },
        [("p", 1, "a", True, "First", None, 5)]
        + [("p", 2, None, False, None, None, 0), ("p", 3, "A", False, None, None, 0)],
    ),
    "live_batch_leaders": (
        make_messages((0, "a", "18:00"), (0, "b", "18:05"), (30, "a", "18:00")),
        [
            (
                make_timestamp("18:00"),
                rank,
                make_timestamp(f"17:5{5 + rank}"),
                "a",
                1,
                10,
            )
            for rank in (1, 2, 3)
        ]
        + [(make_timestamp("18:30"), 1, make_timestamp("18:00"), "a", 2, 1)],
    ),
    "lateness_losses": (
        make_messages((10, "a", "18:10"), (11, "a", "18:08"), (12, "a", "18:04")),
        [
            (0, 3, 2, 1),
            (1, 3, 2, 1),
            (2, 3, 1, 0),
            (5, 3, 1, 0),
            (15, 3, 0, 0),
            (30, 3, 0, 0),
            (60, 3, 0, 0),
        ],
    ),
    "word_count": (
        {
            "documents": [
                {"text": "a A\va,\r\n a\xa0b a"},
                {"text": None},
                {"text": " a "},
            ]
        },
        [("a", 3), ("A", 1), ("a,", 1), ("a\xa0b", 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Start the examples that this test run has selected, several at once."""
    selected = [
        item
        for item in request.session.items
        if item.originalname == test_worked_example.__name__
    ]
    names = [item.callspec.params["name"] for item in selected]
    folders = {
        name: write_snapshot(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in names
    }

    def run(name: str) -> list[tuple]:
        return list(
            map(tuple, discover_queries()[name](spark, folders[name]).collect())
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    rows = sorted(EXAMPLES[name][1], key=repr)
    expected = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    assert sorted(results[name].result(), key=repr) == expected
