"""Typed values from JSON text that may be broken.

Spark's own JSON functions take the readable start of a broken text; here a text
is either read whole or not at all.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def _text(value) -> str | None:
    """Half of a surrogate pair, which JSON can escape, becomes U+FFFD."""
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace") if isinstance(value, str) else None


def _whole(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _reader(kind: T.DataType) -> Callable:
    """A function from a parsed value to one of type ``kind``, or to None if the
    value has another type."""
    if isinstance(kind, T.ArrayType):
        item = _reader(kind.elementType)
        return lambda value: [item(each) for each in value] if isinstance(value, list) else None
    if isinstance(kind, T.StringType):
        return _text
    if isinstance(kind, T.LongType):
        return _whole
    if isinstance(kind, T.BooleanType):
        return lambda value: value if isinstance(value, bool) else None
    raise TypeError(f"JSON fields cannot be read as {kind.simpleString()}; use STRING, BIGINT, BOOLEAN or an ARRAY of these")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _integer(digits: str) -> int | None:
    return int(digits) if len(digits) <= 20 else None


def read_object(text: str | None) -> dict | None:
    """The JSON object that ``text`` consists of, or None if it is anything else.
    Integers of more than 20 characters are read as None.  Nesting too deep for
    the parser counts as unreadable."""
    try:
        found = json.loads(text, parse_constant=_no_constant, parse_int=_integer) if text else None
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def json_object(text: Column, schema: str) -> Column:
    """A struct of the fields in ``schema`` (DDL) from texts that are one complete
    JSON object; NULL for any other text.

    Field names are case-sensitive.  A field that is missing, null or of another
    type is NULL; of a repeated field the last one counts.
    """
    fields = T.StructType.fromDDL(schema)
    readers = {field.name: _reader(field.dataType) for field in fields}
    arrow = to_arrow_type(fields)

    @F.arrow_udf(fields)
    def read(texts: pa.Array) -> pa.Array:
        objects = map(read_object, texts.to_pylist())
        rows = [found if found is None else {name: as_type(found.get(name)) for name, as_type in readers.items()} for found in objects]
        return pa.array(rows, arrow)

    return read(text)
