"""Calendar keys: year, month, day of year, dekad, ISO week, month label, season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dekad(date: Column | str) -> Column:
    """Third of a month: days 1-10 give 1, 11-20 give 2, 21 to the end give 3."""
    day = F.dayofmonth(_c(date))
    return F.least(F.floor((day - 1) / 10) + 1, F.lit(3)).cast("int")


def iso_year(date: Column | str) -> Column:
    """ISO 8601 week-numbering year (2012-12-31 belongs to 2013)."""
    return F.extract(F.lit("YEAROFWEEK"), _c(date)).cast("int")


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number, 1-53; weeks start on Monday."""
    return F.weekofyear(_c(date)).cast("int")


def weeks_in_iso_year(year: Column | str) -> Column:
    """52 or 53: the ISO week of 28 December is the last week of its year."""
    return F.weekofyear(F.make_date(_c(year), F.lit(12), F.lit(28))).cast("int")


def year_month_label(date: Column | str) -> Column:
    """Month period as text, ``yyyy-MM``."""
    return F.date_format(_c(date), "yyyy-MM")


def with_calendar(df: DataFrame, date_col: str = "acq_date") -> DataFrame:
    """Add year, month, day of year and dekad derived from ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "doy": F.dayofyear(d).cast("int"),
        "ten_day": dekad(d),
    })


def with_iso_week(df: DataFrame, date_col: str = "acq_date") -> DataFrame:
    """Add ``iso_year`` and ``iso_week``."""
    return df.withColumns({"iso_year": iso_year(date_col), "iso_week": iso_week(date_col)})


# Meteorological seasons in report order.  Months 3-5, 6-8 and 9-11 form
# Spring, Summer and Autumn; every other month, even a missing one, is Winter.
SEASONS = [("Spring", 1), ("Summer", 2), ("Autumn", 3), ("Winter", 4)]


def season(month: Column | str) -> Column:
    m = _c(month)
    return (F.when(m.between(3, 5), "Spring")
            .when(m.between(6, 8), "Summer")
            .when(m.between(9, 11), "Autumn")
            .otherwise("Winter"))


def season_order(month: Column | str) -> Column:
    m = _c(month)
    return (F.when(m.between(3, 5), 1).when(m.between(6, 8), 2)
            .when(m.between(9, 11), 3).otherwise(4))


# Months of the burning peak seasons (spring and autumn).
PEAK_SEASON_MONTHS = (3, 4, 5, 9, 10, 11)


def in_months(month: Column | str, months=PEAK_SEASON_MONTHS) -> Column:
    """Membership flag that is never NULL: a missing month is outside."""
    return F.coalesce(_c(month).isin(list(months)), F.lit(False))
