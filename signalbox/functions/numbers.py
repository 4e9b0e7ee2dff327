"""Numeric parsers for dirty string columns.

Each function returns null for invalid input, whether or not ANSI mode is enabled. A regex
guards every cast, because Spark's casts also accept strings such as ``12D`` and ``NaN``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName, as_column

_STRICT_INT = r"^[+-]?[0-9]+\z"
_LENIENT_INT = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_DECIMAL = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def strict_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, such as ``+4`` or ``007``."""
    text = as_column(text)
    return F.when(text.rlike(_STRICT_INT), text.try_cast("int"))


def lenient_int(text: ColumnOrName) -> Column:
    """Parse like ``strict_int``, but ignore surrounding spaces and truncate toward zero."""
    text = as_column(text)
    return F.when(
        text.rlike(_LENIENT_INT), F.substring_index(text, ".", 1).try_cast("int")
    )


def lenient_double(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)
