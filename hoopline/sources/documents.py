"""Extract typed fields from untrusted JSON.

Each response body is parsed once into a variant and then read using explicit schemas. Leaf values
are cast individually, so quoted numbers are accepted and a type mismatch affects only that field.
This is slow for large arrays, so ``parse_records`` uses it only as a fallback when a value needs
type coercion.
"""

from __future__ import annotations

import math
import operator
import secrets
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.nested import evaluated_once
from hoopline.functions.numbers import try_parse_as

ANY_OBJECT_SCHEMA = "struct<unread: int>"

_DOCUMENT_COLUMN = "document"
_RESULT_SET_SCHEMA = "struct<headers: array<string>, rowSet: array<array<variant>>>"
# Randomized so that a response body cannot spoof the marker.
_END_MARKER = secrets.token_hex(16)
_CORRUPT_RECORD_COLUMN = "_mistyped"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}
# For string fields, ``from_json`` also stringifies arrays, objects, booleans and numbers.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.0-9eE]++)\z)'


class Field(NamedTuple):
    """An output column and its source JSON key or header. A key of None yields a null column."""

    column: str
    key: str | None
    sql_type: str = "bigint"


FieldReader = Callable[[Column, Sequence[Field]], list[Column]]


def with_parsed_document(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` once per row into the variant column that this module's functions read."""
    # Duplicate keys are valid JSON, but the parser rejects them by default.
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append an end marker to detect trailing content.
    parsed = F.try_parse_json(
        F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END_MARKER}"]'))
    )
    # The explode prevents predicate pushdown from duplicating the parse in downstream filters.
    return responses_df.withColumn(_DOCUMENT_COLUMN, F.explode(F.array(parsed)))


def extract_value(path: str, sql_type: str) -> Column:
    """Return the value at a path such as ``.a.b[0]``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(_DOCUMENT_COLUMN, f"$[0]{path}", sql_type)


def is_object(path: str) -> Column:
    return extract_value(path, ANY_OBJECT_SCHEMA).isNotNull()


def is_complete_object() -> Column:
    """Check whether the body is a single complete JSON object with no trailing content."""
    return is_object("") & F.try_variant_get(
        _DOCUMENT_COLUMN, "$[1]", "string"
    ).eqNullSafe(_END_MARKER)


def is_list(path: str) -> Column:
    return extract_value(path, f"array<{ANY_OBJECT_SCHEMA}>").isNotNull()


def get_list_length(path: str) -> Column:
    """Return the length of the array at ``path``, or 0 if the value is not an array."""
    return F.coalesce(
        F.array_size(extract_value(path, f"array<{ANY_OBJECT_SCHEMA}>")), F.lit(0)
    )


def is_present(path: str) -> Column:
    """Check whether the value at ``path`` is non-null, without serializing large values."""
    return (
        is_object(path)
        | (get_list_length(path) > 0)
        | extract_value(path, "string").isNotNull()
    )


def get_object_keys(path: str) -> Column:
    """Return the keys of the object at ``path``, or an empty array if the value is not an object."""
    return F.coalesce(
        F.map_keys(extract_value(path, f"map<string, {ANY_OBJECT_SCHEMA}>")), F.array()
    )


def get_entry_keys(path: str) -> Column:
    """Return the keys of all objects in the array at ``path``."""
    objects = F.array_compact(
        extract_value(path, f"array<map<string, {ANY_OBJECT_SCHEMA}>>")
    )
    return F.flatten(F.transform(objects, F.map_keys))


def _struct_ddl(field_types: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{key}`: {sql_type}" for key, sql_type in field_types.items())
        + ">"
    )


def text_schema(fields: Sequence[Field], **nested: str) -> str:
    """Build a struct schema with lenient types for ``fields`` and the given types for ``nested``."""
    leaf_types = {
        key: "variant" if sql_type == "string" else "string"
        for _, key, sql_type in fields
        if key
    }
    return _struct_ddl(leaf_types | nested)


def _read(raw_value: Column, sql_type: str) -> Column:
    if sql_type != "string":
        return try_parse_as(raw_value.try_cast("string"), sql_type)
    is_string_or_number = ~F.schema_of_variant(raw_value).rlike(
        "^(?:OBJECT|ARRAY|BOOLEAN)"
    )
    return F.when(is_string_or_number, raw_value.try_cast("string"))


def _typed_columns(
    fields: Sequence[Field], get_raw_value: Callable[[str], Column]
) -> list[Column]:
    return [
        (
            _read(get_raw_value(key), sql_type) if key else F.lit(None).cast(sql_type)
        ).alias(column)
        for column, key, sql_type in fields
    ]


def typed_fields(texts: Column, fields: Sequence[Field]) -> list[Column]:
    """Convert a struct parsed with ``text_schema`` into named, typed columns."""
    return _typed_columns(fields, texts.getField)


def _strict_schema(fields: Sequence[Field], **nested: str) -> str:
    return _struct_ddl({key: sql_type for _, key, sql_type in fields if key} | nested)


def _strict_fields(values: Column, fields: Sequence[Field]) -> list[Column]:
    """Convert a struct parsed with ``_strict_schema`` into named, typed columns.

    As in ``typed_fields``, -0.0 is normalized to 0 and non-finite values such as 1e999 become null.
    """
    columns = []
    for column, key, sql_type in fields:
        value = values[key] if key else F.lit(None).cast(sql_type)
        if sql_type == "double":
            value = F.when(F.abs(value) < math.inf, value + 0.0)
        columns.append(value.alias(column))
    return columns


def text_columns(record: Column, fields: Sequence[Field]) -> list[Column]:
    """Return the string columns from a struct of typed ``fields``."""
    return [record[column] for column, _, sql_type in fields if sql_type == "string"]


def parse_records(
    root: str,
    keys: Sequence[str],
    build_schema: Callable[[Callable[..., str]], str],
    build_records: Callable[[Column, FieldReader], Column],
    texts: Callable[[Column], list[Column]],
) -> Column:
    """Parse the values at ``root.<key>`` into an array of typed records.

    ``build_schema`` builds each value's schema using a function like ``text_schema``, and
    ``build_records`` converts the array of values to records using a reader like ``typed_fields``.

    A valid body that matches the declared types is parsed directly with the strict schema. Any
    other body falls back to per-field casting, as does one where a column returned by ``texts``
    may have come from a non-string JSON value. Both paths produce the same records.
    """
    root_key = root.removeprefix(".")
    root_schema = _struct_ddl(dict.fromkeys(keys, build_schema(_strict_schema)))
    parsed = F.from_json(
        "body",
        _struct_ddl({root_key: root_schema, _CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )

    def build_strict_records(body: Column) -> Column:
        records = build_records(
            F.array(*[body[root_key][key] for key in keys]), _strict_fields
        )
        return F.when(body[_CORRUPT_RECORD_COLUMN].isNull(), records)

    def may_have_coerced_strings(record: Column) -> Column:
        conditions = [
            string_col.rlike(_MAYBE_NON_STRING_PATTERN) for string_col in texts(record)
        ]
        return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)

    candidates = F.array(evaluated_once(parsed, build_strict_records))
    strict_records = F.get(
        F.filter(
            candidates, lambda records: ~F.exists(records, may_have_coerced_strings)
        ),
        0,
    )
    raw_values = F.array(
        *[extract_value(f"{root}.{key}", build_schema(text_schema)) for key in keys]
    )
    return F.coalesce(strict_records, build_records(raw_values, typed_fields))


def result_set(index: int) -> Column:
    """Return the ``headers`` and ``rowSet`` of the result set at ``index`` in a tabular response."""
    return extract_value(f".resultSets[{index}]", _RESULT_SET_SCHEMA)


def typed_cells(
    headers: Column, cells: Column, fields: Sequence[Field]
) -> list[Column]:
    """Extract typed columns from a tabular row by header name. Missing headers or cells yield null."""
    return _typed_columns(
        fields, lambda key: F.get(cells, F.array_position(headers, key).cast("int") - 1)
    )
