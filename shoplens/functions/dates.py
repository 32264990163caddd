"""Dates as the shop exports them: text that is only sometimes a real day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date counts only when written exactly as four-digit year, month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(col: Column | str) -> Column:
    """The date when the text is a real calendar day written ``YYYY-MM-DD``, else null.

    Spaces, a time part, unpadded fields and impossible days such as
    ``2024-02-30`` all give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def bad_date_text(col: Column | str) -> Column:
    """True when the text is neither null, empty, nor a strict ``YYYY-MM-DD`` day."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "") & strict_date(c).isNull()


def month_text(col: Column | str) -> Column:
    """Calendar month of a date as ``YYYY-MM``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def months_before(as_of: dt.date, months: int) -> dt.date:
    """The day ``months`` calendar months before ``as_of``, keeping the day of month.

    When that day does not exist in the target month the date rolls forward into
    the next month, so 2024-02-29 minus 12 months is 2023-03-01.
    """
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    first = dt.date(year, month + 1, 1)
    return first + dt.timedelta(days=as_of.day - 1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
