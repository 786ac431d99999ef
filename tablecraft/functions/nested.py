"""Nested-struct column work: pruning fields and lifting leaves to columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _struct_at(schema: StructType, path: str) -> StructType:
    dtype = schema
    for part in path.split("."):
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            raise ValueError(f"no struct field {path!r}")
        dtype = dtype[part].dataType
    if not isinstance(dtype, StructType):
        raise ValueError(f"{path!r} is not a struct")
    return dtype


def drop_struct_fields(df: DataFrame, column: str, fields: Sequence[str]) -> Column:
    """``column`` without ``fields``; a dotted name reaches into inner structs.

    Unknown names are rejected, as is dropping every field of a struct, which
    Spark refuses at run time.
    """
    top = _struct_at(df.schema, column)
    by_parent: dict[str, set[str]] = {}
    for f in fields:
        parent, _, leaf = f.rpartition(".")
        inner = _struct_at(top, parent) if parent else top
        if leaf not in inner.fieldNames():
            raise ValueError(f"{column}.{f} does not exist")
        by_parent.setdefault(parent, set()).add(leaf)
    for parent, leaves in by_parent.items():
        inner = _struct_at(top, parent) if parent else top
        if set(inner.fieldNames()) <= leaves:
            raise ValueError(f"cannot drop every field of {column}.{parent or ''}".rstrip("."))
    return F.col(column).dropFields(*fields)


def keep_struct_fields(df: DataFrame, column: str, keep: Sequence[str]) -> Column:
    """``column`` with only the named top-level fields."""
    names = _struct_at(df.schema, column).fieldNames()
    return drop_struct_fields(df, column, [n for n in names if n not in keep])


def prune_structs(df: DataFrame, removals: Mapping[str, Sequence[str]],
                  out_names: Mapping[str, str] | None = None) -> DataFrame:
    """Apply a column-to-fields removal map in one projection.

    Each struct is pruned in place unless ``out_names`` gives a new column name.
    """
    out_names = out_names or {}
    return df.withColumns({out_names.get(c, c): drop_struct_fields(df, c, fs)
                           for c, fs in removals.items()})


def leaf_columns(schema: StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, leaf name) of every non-struct field, level by level.

    A struct's own atomic fields come before the leaves of its inner structs;
    lists stay whole.
    """
    out: list[tuple[str, str]] = []
    queue: list[tuple[str, StructType]] = [(prefix, schema)]
    while queue:
        base, struct = queue.pop(0)
        for field in struct.fields:
            path = f"{base}.{field.name}" if base else field.name
            if isinstance(field.dataType, StructType):
                queue.append((path, field.dataType))
            else:
                out.append((path, field.name))
    return out


def flatten_struct(df: DataFrame) -> DataFrame:
    """Lift every nested leaf to a top-level column named after the leaf.

    A NULL parent gives NULL leaves. Two leaves with one name are an error.
    """
    leaves = leaf_columns(df.schema)
    seen: dict[str, str] = {}
    for path, name in leaves:
        if name in seen:
            raise ValueError(f"leaf name {name!r} clashes: {seen[name]} and {path}")
        seen[name] = path
    return df.select(*[F.col(path).alias(name) for path, name in leaves])
