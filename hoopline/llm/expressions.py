"""Column expression helpers for processing an entire text within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.nested import evaluated_once

# Binds an expression to a name. Inlined in a lambda, it would be re-evaluated for each element.
let = evaluated_once


def sanitize_text(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (cumulative sum or maximum) over an array of non-negative integers.

    Each step doubles the stride, because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        padded = F.concat(F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), acc)
        return F.zip_with(acc, F.slice(padded, 1, F.size(acc)), combine)

    def scan(items: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(items)))), items, scan_step
        )

    return let(values, scan)
