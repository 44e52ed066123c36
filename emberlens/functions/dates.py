"""Parsing of the date and time text found in the raw exports.

Each accepted layout is matched by a regular expression first and only then
converted, so a value is either read exactly as one layout or left NULL: no
lenient guessing, and no error is raised for unreadable text (ANSI mode
would otherwise fail the whole job on one bad value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Layouts accepted for the acquisition date of a fire detection, as
# (regular expression, Spark datetime pattern).  The time part of the third
# layout is dropped.
FIRE_DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]

# Layouts accepted for the observation time of a straw-burning report.
REPORT_TIME_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}$", "yyyy/M/d H:mm"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}年\d{1,2}月\d{1,2}日 \d{1,2}:\d{2}$", "yyyy年M月d日 H:mm"),
]


def parse_timestamp(col: Column | str, layouts=REPORT_TIME_LAYOUTS) -> Column:
    """First layout that matches the trimmed text, as a timestamp; else NULL."""
    text = strip_ws(col)
    return F.coalesce(*[
        F.when(text.rlike(regex), F.try_to_timestamp(text, F.lit(pattern)))
        for regex, pattern in layouts
    ])


def parse_date(col: Column | str, layouts=FIRE_DATE_LAYOUTS) -> Column:
    """First layout that matches the trimmed text, as a date; else NULL."""
    return F.to_date(parse_timestamp(col, layouts))
