"""JSON text columns to typed values and back, with stored values laid over defaults."""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _overlay(value: Column, dtype: T.DataType, default: Any) -> Column:
    """``value`` with every null field replaced by the default, recursively for structs."""
    if isinstance(dtype, T.StructType):
        default = default or {}
        fields = [_overlay(value[f.name], f.dataType, default.get(f.name)).alias(f.name) for f in dtype.fields]
        return F.struct(*fields)
    if default is None:
        return value
    lit = F.lit(default) if not isinstance(default, (list, dict)) else F.from_json(F.lit(_json(default)), dtype)
    return F.coalesce(value, lit.cast(dtype))


def _json(v: Any) -> str:
    return json.dumps(v)


def decode_json(text: Column, schema: T.StructType, defaults: dict | None = None) -> Column:
    """Parse JSON text with ``schema``; fields missing or null take ``defaults`` (nested
    dicts for nested structs).  Text that is not JSON gives the defaults."""
    return _overlay(F.from_json(text, schema), schema, defaults or {})


def encode_json(value: Column) -> Column:
    return F.to_json(value)


def laid_over(default: Any, stored: Any) -> Any:
    """``stored`` laid over ``default``: members of objects and items of arrays one by one, at every level.

    Any other stored value wins as it is, null included.
    """
    if isinstance(default, list) and isinstance(stored, list):
        return [laid_over(*pair) for pair in zip(default, stored)] + (default[len(stored):] or stored[len(default):])
    if isinstance(default, dict) and isinstance(stored, dict):
        return default | {name: laid_over(default[name], value) if name in default else value for name, value in stored.items()}
    return stored


def merge_json(*documents: Column) -> Column:
    """JSON objects laid over each other, the last on top; text that is no JSON object changes nothing.

    Unlike :func:`decode_json`, this needs no schema. The result is null where no document is an object.
    """
    def parsed(text: str | None) -> dict | None:
        try:
            value = json.loads(text) if text else None
        except (ValueError, RecursionError):
            return None
        return value if isinstance(value, dict) else None

    def merged(texts: tuple) -> str | None:
        found = None
        for value in filter(lambda v: v is not None, map(parsed, texts)):
            found = value if found is None else laid_over(found, value)
        return None if found is None else json.dumps(found, ensure_ascii=False, separators=(",", ":"))

    @F.pandas_udf("string")
    def merge(columns: pd.DataFrame) -> pd.Series:
        return pd.Series([merged(row) for row in columns.itertuples(index=False, name=None)], dtype=object)

    return merge(F.struct(*[d.alias(f"d{i}") for i, d in enumerate(documents)]))
