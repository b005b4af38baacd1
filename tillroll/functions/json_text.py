"""JSON text columns: typed fields, text values at any depth, and edits of top-level fields."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_object(text: str | Column) -> Column:
    """The parsed text if it is a JSON object, else null."""
    v = F.try_parse_json(text)
    return F.when(variant_kind(v).startswith("OBJECT"), v)


def typed_field(v: Column, path: str, kind: str) -> Column:
    """The string or boolean at a path of a variant; null if it is absent or of another type."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(variant_kind(field) == kind.upper(), F.try_variant_get(v, path, kind))


def _reject_constant(name: str):
    raise ValueError(name)


def parse_strict(text: str) -> object:
    """The value of a JSON text; ValueError for anything else, such as NaN."""
    return json.loads(text, parse_constant=_reject_constant)


def members(value: object) -> Iterator[tuple[str, object]]:
    """The members of an object or array, each with its step in a path; none of a scalar."""
    if isinstance(value, dict):
        yield from ((f".{name}", v) for name, v in value.items())
    elif isinstance(value, list):
        yield from ((f"[{i}]", v) for i, v in enumerate(value))


def nesting_depth(value: object) -> int:
    """1 for a scalar or an empty container, else 1 more than the deepest member."""
    depth, level = 0, [value]
    while level:
        depth, level = depth + 1, [m for v in level for _, m in members(v)]
    return depth


def _text_values(text: str | None) -> list[dict[str, str]]:
    try:
        waiting = [("$", parse_strict(text))]
    except (ValueError, TypeError, RecursionError):
        return []
    found = []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, str):
            found.append({"path": path, "value": value})
        waiting.extend((path + step, member) for step, member in members(value))
    return found


@F.pandas_udf(T.ArrayType(T.StructType().add("path", T.StringType()).add("value", T.StringType())))
def text_values(texts: pd.Series) -> pd.Series:
    """All string values of JSON texts with their paths, such as $.address_book[0].city."""
    return texts.map(_text_values)


def edit_object(
    text: str | Column,
    put: Mapping[str, str] | None = None,
    default: Mapping[str, str] | None = None,
    replace: Mapping[str, str] | None = None,
    remove: Sequence[str] = (),
    extend: Mapping[str, tuple[str, str]] | None = None,
) -> Column:
    """A JSON object's text after edits of its top-level fields, all made in one pass; null for other texts.

    New values are given as JSON. `put` sets a field, `default` adds one that is absent,
    `replace` changes one that is present, and `extend` puts a value before and one
    after the members of an array. A field that holds JSON null is present.
    """
    put, default, replace, extend = (dict(x or {}) for x in (put, default, replace, extend))
    fields = json_object(text).cast("map<string,variant>")
    new = lambda value: F.parse_json(F.lit(value))

    def edited(name: Column, value: Column) -> Column:
        out = value
        for field, json_value in replace.items():
            out = F.when(name == field, new(json_value)).otherwise(out)
        for field, (first, last) in extend.items():
            longer = F.concat(F.array(new(first)), F.try_variant_get(value, "$", "array<variant>"), F.array(new(last)))
            out = F.when((name == field) & variant_kind(value).startswith("ARRAY"), longer.cast("variant")).otherwise(out)
        return out

    kept = F.transform_values(F.map_filter(fields, lambda name, _: ~name.isin([*remove, *put])), edited)
    added = [F.create_map(F.lit(field), new(value)) for field, value in put.items()]
    for field, value in default.items():
        added.append(F.map_filter(F.create_map(F.lit(field), new(value)), lambda name, _: ~F.map_contains_key(fields, name)))
    return F.to_json(F.map_concat(kept, *added))
