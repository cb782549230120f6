"""Date parsing of catalog and register text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.functions.text import col_, trim_ws

# 'yyyy-MM-dd', optionally followed by a space and a clock time.
_DATE_WITH_OPTIONAL_TIME = r"^(\d{4}-\d{2}-\d{2})(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"
_DATE_ONLY = r"^(\d{4}-\d{2}-\d{2})$"


def parse_catalog_date(text: Column | str) -> Column:
    """Date of a trimmed 'yyyy-MM-dd' text, optionally with a time; other text gives null."""
    d = F.regexp_extract(trim_ws(col_(text)), _DATE_WITH_OPTIONAL_TIME, 1)
    return F.when(d != "", d.try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """Date of a trimmed 'yyyy-MM-dd' text; anything else gives null."""
    d = F.regexp_extract(trim_ws(col_(text)), _DATE_ONLY, 1)
    return F.when(d != "", d.try_cast("date"))


def days_from(date: Column, as_of: dt.date) -> Column:
    """Whole days from ``as_of`` to ``date`` (negative when already past)."""
    return F.datediff(date, F.lit(as_of))
