"""Column expressions for normalizing and comparing names.

A track is identified by its normalized artist and title. Charts apply a lighter normalization to
artists, which preserves internal whitespace as sent by the player.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"

# Regex character class body matching Unicode White_Space and the separators U+001C to U+001F.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def has_text(text: Column | str) -> Column:
    """Return true if the value contains a non-whitespace character. Null yields false."""
    value = F.col(text) if isinstance(text, str) else text
    # Fast path: most values start with a visible ASCII character and can skip the regex.
    return F.isnotnull(value) & (
        value.between("!", "~") | value.rlike(f"[^{_WHITE_SPACE}]")
    )


def is_non_empty(text: Column | str) -> Column:
    """Return true if the value is neither null nor empty. Whitespace-only strings count as non-empty."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse whitespace runs to one space and trim it. Null becomes an empty string."""
    lowercased = F.lower(F.coalesce(name, F.lit("")))
    return F.trim(F.regexp_replace(lowercased, f"[{_WHITE_SPACE}]+", " "))


def track_key(
    artist: Column | str = "artist_name", title: Column | str = "track_name"
) -> Column:
    """Build the track key from the artist and title, normalizing case and whitespace."""
    return F.concat(normalize_name(artist), F.lit(KEY_SEPARATOR), normalize_name(title))


def normalize_chart_artist(name: Column | str = "artist_name") -> Column:
    """Lowercase and trim an artist name for use in charts."""
    return F.lower(F.trim(name))
