"""Date, season and UTC timestamp helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_FOUR_DIGITS = "([0-9]{4})"


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def is_within_days(date_col: Column, start_date: date, num_days: int) -> Column:
    """Return whether ``date_col`` is in the range [start_date, start_date + num_days)."""
    return date_col.between(start_date, start_date + timedelta(days=num_days - 1))


def season_year(season: Column, pattern: str = FIRST_FOUR_DIGITS) -> Column:
    """Extract a season id's year using the first group of ``pattern``, or null if unmatched."""
    return F.regexp_extract(season, pattern, 1).try_cast("int")


def season_label(year: Column) -> Column:
    """Format a season's start ``year`` as a label, e.g. 1999 becomes ``1999-00``."""
    return F.format_string("%d-%02d", year, (year + 1) % 100)


def _to_utc_ntz(instant: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return _to_utc_ntz(instant).cast("date")


def utc_text(instant: Column) -> Column:
    """Format ``instant`` as yyyy-MM-dd HH:mm:ss in UTC."""
    return _to_utc_ntz(instant).cast("string")


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600)))
