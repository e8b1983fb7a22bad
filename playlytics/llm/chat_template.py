"""A reversible chat template, implemented as column expressions.

A conversation is ``<s>`` followed by its turns, each wrapped in its role's delimiters. In message text,
backslashes are doubled and every control string gets a backslash after its first character, so the
text cannot open or close a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlytics.llm.common import let

BOS_TOKEN = "<s>"

# Prefix and suffix for each known role. Any other role has its name written before the text.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"

_CONTROL_STRINGS = (
    BOS_TOKEN,
    *[delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair],
    _ROLE,
    _TEXT,
    _END_ROLE,
)
_TURN_PREFIX_PATTERN = "|".join(
    re.escape(prefix) for prefix, _ in _ROLE_DELIMITERS.values()
)
_TURN_SUFFIX_PATTERN = "|".join(
    re.escape(suffix) for _, suffix in [*_ROLE_DELIMITERS.values(), (_TEXT, _END_ROLE)]
)
_TURN_PATTERN = f"(?s)({_TURN_PREFIX_PATTERN}|{re.escape(_ROLE)}(.*?){re.escape(_TEXT)})(.*?)(?:{_TURN_SUFFIX_PATTERN})"
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *[
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in _CONTROL_STRINGS
        ],
    ]
)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    return F.regexp_replace(text, rf"(?=[\\<\[])(?:{_ESCAPE_PATTERN})", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_prefix(role: Column) -> Column:
    """Return the opening delimiter for a turn with the given role."""
    role_cases = [
        F.when(role == name, prefix) for name, (prefix, _) in _ROLE_DELIMITERS.items()
    ]
    return F.coalesce(*role_cases, F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT)))


def turn_suffix(role: Column) -> Column:
    """Return the closing delimiter for a turn with the given role."""
    return F.coalesce(
        *[
            F.when(role == name, suffix)
            for name, (_, suffix) in _ROLE_DELIMITERS.items()
        ],
        F.lit(_END_ROLE),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_cases = [
            F.when(turn.startswith(prefix), name)
            for name, (prefix, _) in _ROLE_DELIMITERS.items()
        ]
        role, text = [
            unescape(F.regexp_extract(turn, _TURN_PATTERN, group)) for group in (2, 3)
        ]
        return F.struct(F.coalesce(*role_cases, role).alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), parse_turn
    )


def extract_spans(formatted: Column, spans: Column | str) -> Column:
    """Extract and unescape the text at ``spans``, each a 0-based ``start`` and a ``length`` in UTF-8 bytes."""

    def extract_span(utf8: Column, span: Column) -> Column:
        return unescape(
            F.substring(utf8, span["start"] + 1, span["length"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda utf8: F.transform(spans, lambda span: extract_span(utf8, span)),
    )
