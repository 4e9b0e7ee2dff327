"""String expressions for station names, the ``measures`` field and free-text notes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: keep only ASCII letters and digits, then uppercase."""
    return F.upper(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))


def is_cancelled(measures: ColumnOrName) -> Column:
    """Check for ``cancelled``, ignoring ASCII case and surrounding spaces. Null yields false."""
    return F.coalesce(as_column(measures).rlike(r"(?i)^ *cancelled *\z"), F.lit(False))


def note_terms(note: ColumnOrName) -> Column:
    """Tokenize a note into distinct lowercase words of three or more letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(note), F.lit(r"\p{L}{3,}"), 0))
