"""Helpers for arrays and structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_first_occurrence(ids: Column, element_id: Column, index: Column) -> Column:
    """Return whether ``element_id`` first occurs in ``ids`` at the zero-based ``index``."""
    return F.array_position(ids, element_id) == index + 1


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(value)``, evaluating ``value`` once even if ``use`` references it in a loop."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def deduplicate_by_id(array_col: Column, id_field: str) -> Column:
    """Deduplicate an array of structs by id, keeping first occurrences and dropping null ids."""

    def keep_first_occurrences(items: Column) -> Column:
        ids = items[id_field]
        return F.filter(
            items, lambda item, index: is_first_occurrence(ids, item[id_field], index)
        )

    return evaluated_once(array_col, keep_first_occurrences)


def flatten_columns(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> list[Column]:
    """Recursively flatten ``schema`` into columns, naming struct fields ``<column>_<field>``."""
    columns = []
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            columns += flatten_columns(field.dataType, path)
        else:
            quoted_path = ".".join("`" + name.replace("`", "``") + "`" for name in path)
            columns.append(F.col(quoted_path).alias("_".join(path)))
    return columns
