"""JSON helpers: every leaf is read as text and cast afterwards.

``from_json`` with numeric leaf types turns ``"4.5"`` into null, while feeds
send numbers as text now and then; reading leaves as strings and casting with
``try_cast`` accepts both and lets us tell *absent* (null text) from *present
but not a number* (text that does not cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# No feed has numbers beyond this, nor do timestamps reach it in milliseconds.
LARGEST = 1e15


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object (``json_object_keys`` is null otherwise)."""
    return F.json_object_keys(text).isNotNull() & text.rlike(r"\}\s*$")


def string_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def num(text: Column) -> Column:
    """Text to double; null when absent, not numeric or not finite."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < LARGEST, value)


def bad_number(text: Column) -> Column:
    """Present but not a finite number."""
    return text.isNotNull() & num(text).isNull()


def bad_bool(text: Column) -> Column:
    return text.isNotNull() & text.try_cast("boolean").isNull()


def iso_time(text: Column) -> Column:
    """ISO-8601 text with ``Z``, a numeric offset or no zone (taken as UTC); null without a date."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(text))
