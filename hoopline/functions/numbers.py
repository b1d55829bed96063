"""Lenient parsers for numeric strings. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
# Validate before casting, because a cast alone also accepts "nan", "inf" and "215d".
_SCIENTIFIC_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INTEGER_CANDIDATE_PATTERN = (
    r"[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE](?:\+?[0-9]{1,2}|-0?[0-9]))?"
)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def _split_part_as_double(text: Column, delimiter: str, part_num: int) -> Column:
    return F.split_part(text, F.lit(delimiter), F.lit(part_num)).try_cast("double")


def real_number(text: Column) -> Column:
    """Parse a double with an optional sign, fraction and exponent, returning null if invalid."""
    return F.when(_is_full_match(text, _SCIENTIFIC_PATTERN), text.try_cast("double"))


def plain_number(text: Column) -> Column:
    """Parse an unsigned number with an optional decimal fraction, returning null if invalid."""
    return F.when(_is_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def calendar_year(text: Column) -> Column:
    """Parse a year of one to four digits, returning null if invalid."""
    return F.when(_is_full_match(text, "[0-9]{1,4}"), text.try_cast("int"))


def whole_number(text: Column) -> Column:
    """Parse an integer value that fits in a bigint, such as ``40``, ``40.0`` or ``4e1``.

    Casts via decimal because a double would lose precision on large ids.
    """
    as_decimal = F.when(
        _is_full_match(text, _INTEGER_CANDIDATE_PATTERN),
        text.try_cast("decimal(38, 19)"),
    )
    as_bigint = as_decimal.try_cast("bigint")
    return F.coalesce(
        text.try_cast("bigint"), F.when(as_bigint == as_decimal, as_bigint)
    )


def try_parse_as(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null if invalid."""
    parser = {"double": real_number, "bigint": whole_number}.get(sql_type)
    return parser(text) if parser else text.try_cast(sql_type)


def readable_minutes(text: Column) -> Column:
    """Parse playing time in ``M`` or ``M:S`` format into minutes, returning null if invalid."""
    seconds = F.coalesce(_split_part_as_double(text, ":", 2), F.lit(0.0))
    return F.when(
        _is_full_match(text, f"{_DECIMAL_PATTERN}(?::{_DECIMAL_PATTERN})?"),
        _split_part_as_double(text, ":", 1) + seconds / 60,
    )


def parsed_minutes(text: Column) -> Column:
    """Parse playing time into minutes, defaulting to 0 for unparseable values such as ``DNP``."""
    return F.coalesce(readable_minutes(text), F.lit(0.0))


def height_inches(text: Column) -> Column:
    """Parse a height in feet-inches format (``6-9``) into inches, returning null if invalid."""
    return F.when(
        _is_full_match(text, "[0-9]+-[0-9]+"),
        _split_part_as_double(text, "-", 1) * 12 + _split_part_as_double(text, "-", 2),
    )


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.expr(f"nanvl({col_name}, NULL)")


def missing_as_zero(col_name: str) -> Column:
    """Cast the column to double, replacing null and NaN with 0."""
    return F.expr(f"coalesce(nanvl(double({col_name}), 0D), 0D)")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def two_decimals(value: Column) -> Column:
    """Round half to even at two decimal places in binary arithmetic, matching NumPy and pandas.

    ``bround`` uses a double's decimal string representation, so it rounds some ties differently.
    """
    return F.rint(value * 100) / 100
