"""Generate a small snapshot covering edge cases and invalid input.

All data is synthetic, and the malformed lines and messages are intentional.
"""

import datetime
import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import BASE_TIME, TABLE_SCHEMAS, format_timestamp

_ARTISTS = [
    "The Quorvels",
    "Glass Harbor",
    "Éclair",
    "北の風",
    'Say "When',
    "A||B",
    "Back\\Slash",
    "Moth 🦋",
]
_TITLES = [
    "Low Tide Rising",
    "Low Tide Risign",
    "Slow Tide Rising",
    "Paper Lanterns",
    "Paper Lantern",
    "Dawn",
    "ÅÄÖ",
]
_BLANKS = ["", " ", "\u00a0\u2003", "\x1f"]
_INVALID_TIMESTAMPS = [
    "",
    "2009-02-30T10:00:00Z",
    "2009-04-01T24:00:00Z",
    "2009-04-01 10:00:00",
    "2009-04-01T10:00:00Z ",
    "2009-04-01T1",
    "yesterday",
]
_BOUNDARY_TIMESTAMPS = [
    "1970-01-01T00:00:00Z",
    "2009-05-01T00:00:00Z",
    "2038-01-19T03:14:08Z",
]
_INVALID_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'"text"',
    b'{"user_id": "cut',
    b'{"user_id": "\xff"}',
    b"{} {}",
    b"{}",
]


def write_snapshot(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet; tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_snapshot(output_dir: Path) -> str:
    """Write deterministic edge-case tables, shuffling the rows of each."""
    rng = random.Random(7)
    messages = _generate_messages(rng)
    tables = {
        "play_history": _generate_play_history(rng),
        "raw_log": _generate_log_lines(
            rng, 3600, datetime.datetime(2009, 4, 25), width=6
        ),
        "live_lines": _generate_log_lines(
            rng, 150, datetime.datetime(2009, 5, 1), width=7
        ),
        "catalog_lines": _generate_catalog_lines(rng),
        "play_messages": messages,
        "playlists": [
            {**_generate_playlist(rng, f"p{i}"), "created_at": _random_timestamp(rng)}
            for i in range(25)
        ],
        "playlist_commands": generate_edge_case_commands(rng),
        "documents": [
            {"doc_id": i, "text": text}
            for i, text in enumerate(
                [None, "", "a  b\ta\r\nB\x0bc\x0c", "\ufeffa é\u00a0x a,", "a  b\ta"]
            )
        ],
    }
    return write_snapshot(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def generate_edge_case_commands(rng: random.Random) -> list[dict]:
    """Generate commands for existing and unknown playlists, including retries, unknown operations and null fields."""
    commands = []
    for command_id in range(0, 900, 3):
        command = {
            **_generate_playlist(
                rng, _skewed_choice(rng, [f"p{i}" for i in range(35)] + [None] * 3)
            ),
            "command_id": command_id,
            "op": rng.choice(
                ["append"] * 10
                + ["insert"] * 4
                + ["delete", "delete", "find", "find", "Append", None]
            ),
            "track_key": _maybe_inject_edge_case(
                rng, _make_track_key(*_random_track(rng)), [None]
            ),
            "issued_at": _random_timestamp(rng),
        }
        commands += [command] * _maybe_inject_edge_case(rng, 1, [2, 3])
    return commands


def _generate_play_history(rng: random.Random) -> list[dict]:
    plays = []
    for _ in range(700):
        fields = [
            field or rng.choice([None, ""])
            for field in _generate_play(rng, datetime.datetime(2009, 2, 20), days=70)
        ]
        plays += [fields] * _maybe_inject_edge_case(rng, 1, [2])
    return [
        dict(zip(TABLE_SCHEMAS["play_history"].names, [2 * seq, *fields]))
        for seq, fields in enumerate(plays)
    ]


def _generate_log_lines(
    rng: random.Random, count: int, start: datetime.datetime, width: int
) -> list[dict]:
    lines = []
    for _ in range(count):
        line = "\t".join(_generate_play(rng, start, days=12)[:width])
        malformed_lines = [
            "",
            " \t ",
            "no tab",
            line[: len(line) // 2],
            f"{line}\textra",
            line + line,
        ]
        lines += [
            _maybe_inject_edge_case(rng, line, malformed_lines)
        ] * _maybe_inject_edge_case(rng, 1, [2])
    return _add_line_numbers(lines)


def _generate_catalog_lines(rng: random.Random) -> list[dict]:
    lines = [
        "[",
        "",
        "]",
        ",",
        ",{}",
        ',{"_id": 7}',
        ',{"_id": " "}',
        ',{"_id": "cut',
        ',["_id"]',
        ',,{"_id": "x"}',
    ]
    for _ in range(40):
        artist, title = _random_track(rng)
        document = {
            "_id": _make_track_key(artist, title),
            "artist_name": _random_spelling(rng, artist),
            "track_name": title,
            "more": [1],
        }
        document.pop(_maybe_inject_edge_case(rng, "more", list(document)))
        lines.append(
            rng.choice([",", ""])
            + json.dumps(document, ensure_ascii=rng.random() < 0.5)
        )
    return _add_line_numbers(rng.sample(lines, len(lines)))


def _generate_messages(rng: random.Random) -> list[dict]:
    records = []
    for _ in range(350):
        user_id, played_at, _, artist, _, title, track_key = _generate_play(
            rng, datetime.datetime(2009, 5, 15), days=1
        )
        arrived_at = BASE_TIME + datetime.timedelta(seconds=rng.uniform(1500, 3900))
        sent_at = format_timestamp(
            arrived_at
            - datetime.timedelta(
                seconds=_maybe_inject_edge_case(rng, 2, [61, 200, 900, -90])
            )
        )
        fields = {
            "user_id": user_id,
            "played_at": played_at,
            "artist_name": artist,
            "track_name": title,
            "track_key": track_key,
        }
        fields["sent_at"] = _maybe_inject_edge_case(rng, sent_at, _INVALID_TIMESTAMPS)
        fields |= _maybe_inject_edge_case(
            rng,
            {},
            [
                {"user_id": 7},
                {"track_key": None},
                {"user_id": None},
                {"more": {"a": []}},
            ],
        )
        payload = _maybe_inject_edge_case(
            rng,
            json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode(),
            _INVALID_PAYLOADS,
        )
        records += [
            {
                "arrived_at": arrived_at,
                "msg_key": user_id.encode(),
                "msg_value": payload,
            }
        ] * _maybe_inject_edge_case(rng, 1, [2])
    return [
        {"message_id": message_id, **record}
        for message_id, record in enumerate(records)
    ]


def _generate_play(
    rng: random.Random, start: datetime.datetime, days: int
) -> list[str]:
    artist, title = _random_track(rng)
    # Align plays to 10-minute intervals so that tied timestamps and gaps of exactly 30 minutes are common.
    played_at = start + datetime.timedelta(
        days=rng.randrange(0, days, 3), minutes=10 * rng.randrange(30)
    )
    return [
        _random_user_id(rng),
        _maybe_inject_edge_case(
            rng, format_timestamp(played_at), _INVALID_TIMESTAMPS + _BOUNDARY_TIMESTAMPS
        ),
        _maybe_inject_edge_case(rng, f"a{len(artist)}", [""]),
        _random_spelling(rng, artist),
        _maybe_inject_edge_case(rng, f"{artist}-{title[:3]}", ["", " "]),
        _random_spelling(rng, title),
        _maybe_inject_edge_case(
            rng,
            _make_track_key(artist, title),
            [*_BLANKS, "no separator", "||no artist at all", f"once||{played_at}"],
        ),
    ]


def _generate_playlist(rng: random.Random, playlist_id: str | None) -> dict:
    tracks = [
        _maybe_inject_edge_case(
            rng, _make_track_key(*_random_track(rng)), [None, "unknown"]
        )
        for _ in range(rng.choice([0, 2, 6, 25]))
    ]
    return {
        "playlist_id": playlist_id,
        "user_id": _maybe_inject_edge_case(rng, _random_user_id(rng), [None]),
        "playlist_name": rng.choice(["Mix", "", None]),
        "tracks": _maybe_inject_edge_case(rng, tracks, [None]),
    }


def _random_timestamp(rng: random.Random) -> datetime.datetime | None:
    return _maybe_inject_edge_case(
        rng, BASE_TIME + datetime.timedelta(seconds=rng.uniform(1500, 3900)), [None]
    )


def _random_user_id(rng: random.Random) -> str:
    return _maybe_inject_edge_case(
        rng, _skewed_choice(rng, [f"u{i}" for i in range(12)]), ["", " ", "U0"]
    )


def _random_track(rng: random.Random) -> tuple[str, str]:
    return _skewed_choice(
        rng, [(artist, title) for artist in _ARTISTS for title in _TITLES]
    )


def _make_track_key(artist: str, title: str) -> str:
    return f"{artist}||{title}".lower()


def _random_spelling(rng: random.Random, name: str) -> str:
    variants = [
        name.upper(),
        f" {name} ",
        name.replace(" ", "\u3000 "),
        rng.choice(_BLANKS),
    ]
    return rng.choice([name] * 8 + variants)


def _add_line_numbers(lines: list[str]) -> list[dict]:
    return [{"line_no": 3 * i, "line": line} for i, line in enumerate(lines)]


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_inject_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default
