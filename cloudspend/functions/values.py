"""Typed values from export text: money, timestamps and dates.

Empty or unparsable text becomes NULL instead of failing the load, so one odd value
never stops a month from loading; the raw line stays available in the landed table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"

# 'yyyy/MM/dd HH:mm:ss', the timestamp layout of the AWS billing export.
_SLASHED_TIMESTAMP = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"


def to_money(text: Column) -> Column:
    """Decimal in plain or exponent notation; NULL when empty or unparsable."""
    return text.try_cast(MONEY)


def slashed_timestamp(text: Column) -> Column:
    """Wall-clock timestamp without time zone from 'yyyy/MM/dd HH:mm:ss' text.

    The text is checked against the layout, then cast as ISO text; the cast to
    timestamp_ntz involves no time zone, and impossible dates such as February
    30th give NULL.
    """
    return F.when(text.rlike(_SLASHED_TIMESTAMP), F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def us_date(text: Column) -> Column:
    """Date from 'M/d/yyyy' text, the layout of the Azure usage export."""
    return F.try_to_date(text, "M/d/yyyy")


def iso_date(text: Column) -> Column:
    """Date from 'yyyy-MM-dd' text."""
    return F.try_to_date(text, "yyyy-MM-dd")
