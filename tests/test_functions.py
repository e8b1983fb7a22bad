"""Tests for the shared text, timestamp and JSON functions. Malformed values are synthetic."""

import datetime
import sys

from pyspark.sql import functions as F

from playlytics.functions.text import normalize_chart_artist, has_text, track_key
from playlytics.functions.times import (
    format_epoch_second,
    extract_hour,
    to_epoch_second,
    to_utc_date,
)
from playlytics.operators.json_objects import with_parsed_object
from playlytics.operators.messages import decode_messages
from playlytics.schemas import string_schema
from tests.builders import make_df

WHITESPACE_CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
]


def evaluate_expression(spark, expression, values) -> dict:
    return dict(make_df(spark, value=values).select("value", expression).collect())


def test_has_text_is_false_only_for_null_empty_or_whitespace(spark):
    expected = dict.fromkeys([None, "", *WHITESPACE_CHARS], False) | dict.fromkeys(
        ["\u200b", "\ufeff", "\x00", " a "], True
    )
    assert evaluate_expression(spark, has_text("value"), expected) == expected


def test_track_key_normalizes_case_and_whitespace(spark):
    names = [
        None,
        "",
        "ΟΔΟΣ",
        "İz",
        "E\u0301",
        "a||b",
        *[f"{space}Low{space}{space}TIDE{space}" for space in WHITESPACE_CHARS],
    ]
    expected = {name: " ".join((name or "").lower().split()) + "||x" for name in names}
    assert (
        evaluate_expression(spark, track_key("value", F.lit(" X")), names) == expected
    )


def test_normalize_chart_artist_trims_only_ascii_spaces(spark):
    expected = {
        " Glass  Harbor ": "glass  harbor",
        "\u00a0Moth": "\u00a0moth",
        " ": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, normalize_chart_artist("value"), expected)
        == expected
    )


def test_timestamp_parsing_is_strict(spark):
    valid = [
        "2009-04-30T23:59:59Z",
        "2008-02-29T00:00:00Z",
        "1582-10-10T12:00:00Z",
        "0001-01-01T00:00:00Z",
    ]
    invalid = [
        None,
        "",
        "2009-02-29T00:00:00Z",
        "2009-04-30T24:00:00Z",
        "2009-04-30T23:59:60Z",
        "2009-04-30T23:59:59",
        "2009-04-30 23:59:59Z",
        "2009-04-30T23:59:59.5Z",
        "2009-04-30T23:59:59Z\n",
        "2009-4-30T23:59:59Z",
        "0000-01-01T00:00:00Z",
    ]
    epoch_seconds = {
        text: int(datetime.datetime.fromisoformat(text).timestamp()) for text in valid
    }
    assert evaluate_expression(
        spark, to_epoch_second("value"), valid + invalid
    ) == epoch_seconds | dict.fromkeys(invalid)
    assert evaluate_expression(
        spark, format_epoch_second(to_epoch_second("value")), valid
    ) == {text: text for text in valid}


def test_dates_use_utc_day_boundaries(spark):
    expected = {
        "2009-05-01T00:00:00Z": datetime.date(2009, 5, 1),
        "2009-04-30T23:59:59Z": datetime.date(2009, 4, 30),
    }
    assert evaluate_expression(spark, to_utc_date("value"), expected) == expected


def test_extract_hour_does_not_validate_timestamp(spark):
    expected = {
        "2009-02-30T07:00:00Z": 7,
        "2009-04-01 99": 99,
        "2009-04-01T7:00": None,
        "short": None,
        None: None,
    }
    assert evaluate_expression(spark, extract_hour("value"), expected) == expected


def test_json_parsing_requires_a_single_complete_object(spark):
    valid = {
        "{}": (None,),
        ' {"b": [1], "a": "\\u00e9 \\"x\\""}\n': ('é "x"',),
        '{"a": null}': (None,),
        '{"a": 7}': ("7",),
        '{"a": {"b":true}}': ('{"b":true}',),
        '{"a": "x", "_seal": "1"}': ("x",),
    }
    invalid = [
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"a": "x"}]',
        '{"a": "x"',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 'x'}",
    ]
    json_df = make_df(spark, value=[*valid, *invalid])
    parsed = dict(
        with_parsed_object(
            json_df, "parsed", F.col("value"), string_schema("a")
        ).collect()
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_decode_messages_preserves_json_number_literals(spark):
    literals = [
        "12345678.5",
        "0.0001",
        "1.50",
        "1e400",
        "-0",
        "-2E+3",
        "12345678901234567890.1",
        '[1.0,{"a":"x:2.50"},7]',
    ]
    expected = {f'{{"x": "\\":1.5,", "user_id": {text} }}': text for text in literals}
    expected |= dict.fromkeys(
        ['{"user_id": 1.}', '{"user_id": 01.5}', '{"user_id": 1.5, 2.5: 3}']
    )
    decoded_df = decode_messages(make_df(spark, msg_value=map(str.encode, expected)))
    assert {
        row.msg_value.decode(): row.user_id for row in decoded_df.collect()
    } == expected
