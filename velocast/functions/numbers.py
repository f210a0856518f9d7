"""Numeric conversion expressions.

Text that is not a number (``mq``, empty text, ``29l.45``, ``T``, ``-``)
becomes null instead of failing the job, whatever the session's ANSI
setting: ``try_cast`` keeps the conversion inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A plain decimal number; Spark's own cast also takes words such as ``NaN`` and endings such as ``5d``.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_double(text: Column) -> Column:
    """Text as double, null when it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def kelvin_to_celsius(kelvin_text: Column) -> Column:
    """Kelvin text to degrees Celsius (unrounded)."""
    return to_double(kelvin_text) - F.lit(273.15)


def percent_to_fraction(percent_text: Column) -> Column:
    """Percent text to a fraction of one."""
    return to_double(percent_text) / F.lit(100)


def is_missing(text: Column) -> Column:
    """True when the text is null, empty or not a number."""
    return to_double(text).isNull()
