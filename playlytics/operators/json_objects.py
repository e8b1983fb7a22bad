"""Strict parsing of one JSON object per value."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playlytics.operators.frames import with_column_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

# Patterns for text that the parser preserves verbatim (strings, integers and other syntax), and for any other number.
_VERBATIM_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"

# Randomly generated per process so that it cannot collide with message content.
_NUMBER_MARKER = uuid.uuid4().hex


def with_parsed_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into a struct column, which is null unless the text is exactly one JSON object in valid UTF-8.

    ``from_json`` alone stops after the first value and returns the same nulls for ``{}`` and malformed
    input. The text is therefore parsed as the first element of an array, followed by a sentinel containing
    the text's hash. The parser reaches the sentinel only if the object has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["),
        F.try_validate_utf8(text),
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]'),
    )
    element_schema = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, StringType())]
    )
    parsed = with_column_once(
        df,
        "_pair",
        F.from_json(wrapped_json, ArrayType(element_schema), _STRICT_JSON_OPTIONS),
    )
    is_valid = (F.size("_pair") == 2) & (F.get("_pair", 1)[_SENTINEL_FIELD] == sentinel)
    return with_column_once(
        parsed, name, F.when(is_valid, F.get("_pair", 0).dropFields(_SENTINEL_FIELD))
    ).drop("_pair")


def protect_numbers(text: Column) -> Column:
    """Rewrite JSON numbers that the parser would convert to doubles as marker-prefixed strings."""
    quoted = F.regexp_replace(
        text, rf"\G({_VERBATIM_PATTERN})({_NUMBER_PATTERN})", f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.when(
        text.rlike(r"[:,\[]\s*+(-0|-?\d++[.eE])") & F.is_valid_utf8(text), quoted
    ).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Restore the original number literals in a field parsed from the output of ``protect_numbers``."""
    restored = F.regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)
