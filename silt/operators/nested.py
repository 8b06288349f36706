"""Nested documents to flat, stable columns.

Sources deliver documents whose optional subtrees come and go.  ``conform_to_schema``
projects any input onto one declared schema (absent fields become typed nulls), so every
downstream projection sees the same columns whichever subtrees a delivery carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(struct_type: T.StructType, name: str) -> T.StructField | None:
    for f in struct_type.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def _conform(expr: Column, have: T.DataType, want: T.DataType) -> Column:
    """Rebuild ``expr`` (of type ``have``) as type ``want``, padding missing fields."""
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            return F.lit(None).cast(want)
        parts = []
        for f in want.fields:
            src = _field(have, f.name)
            sub = _conform(expr[src.name], src.dataType, f.dataType) if src else F.lit(None).cast(f.dataType)
            parts.append(sub.alias(f.name))
        return F.when(expr.isNull(), F.lit(None).cast(want)).otherwise(F.struct(*parts))
    if isinstance(want, T.ArrayType):
        if not isinstance(have, T.ArrayType):
            return F.lit(None).cast(want)
        if have.elementType == want.elementType:
            return expr
        return F.transform(expr, lambda e: _conform(e, have.elementType, want.elementType))
    if isinstance(want, T.MapType):
        if isinstance(have, T.MapType):
            if have.valueType == want.valueType:
                return expr.cast(want)
            return F.transform_values(expr, lambda k, v: _conform(v, have.valueType, want.valueType))
        if isinstance(have, T.StructType):
            # An object whose keys are data, inferred as a struct: re-read it as a map.
            return F.from_json(F.to_json(expr), want)
        return F.lit(None).cast(want)
    if isinstance(want, T.StringType) and isinstance(have, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(expr)
    if have == want:
        return expr
    return expr.try_cast(want)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: names matched case-insensitively, missing fields null."""
    cols = []
    for f in schema.fields:
        src = _field(df.schema, f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(_conform(F.col(f"`{src.name}`"), src.dataType, f.dataType).alias(f.name))
    return df.select(*cols)


def has_path(schema: T.StructType, path: str) -> bool:
    """Whether a dotted path exists (case-insensitively), looking through arrays."""
    current: T.DataType = schema
    for part in path.split("."):
        while isinstance(current, T.ArrayType):
            current = current.elementType
        if not isinstance(current, T.StructType):
            return False
        f = _field(current, part)
        if f is None:
            return False
        current = f.dataType
    return True


def optional_path(df: DataFrame, candidates: list[str], name: str) -> DataFrame:
    """Add ``name`` from the first candidate path that exists in the schema, else null.

    Decided once per dataset from its schema, not per row.
    """
    for path in candidates:
        if has_path(df.schema, path):
            return df.withColumn(name, F.col(path))
    return df.withColumn(name, F.lit(None).cast("string"))


def flatten_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select dotted paths as flat columns: ``{"output_name": "a.b.c"}``."""
    return df.select(*[F.col(p).alias(n) for n, p in paths.items()])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def pad_missing(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """Add absent columns as typed constants: ``{"name": (value, "type")}``."""
    absent = {n: F.lit(v).cast(t) for n, (v, t) in defaults.items() if n not in df.columns}
    return df.withColumns(absent) if absent else df


def empty_list_flag(c) -> Column:
    """True when an array is empty or null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.size(c) <= 0, F.lit(True))


def match_flag(c, value) -> Column:
    """True on equality with ``value``; a null value gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(value))


def conform_columns(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Emit exactly the given (name, type) output columns, in order, cast to their types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def explode_field(df: DataFrame, array: str, keep: list[str], position: str | None = None) -> DataFrame:
    """One row per element of an array of structs, the element's fields kept together.

    Null or empty arrays give no rows.  ``position`` names an optional 1-based index.
    """
    if position:
        return df.select(*keep, F.posexplode(array).alias("_pos", "_el")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias(position), "_el.*")
    return df.select(*keep, F.inline(array))


def explode_product(df: DataFrame, arrays: dict[str, str], keep: list[str]) -> DataFrame:
    """Independent explodes of several arrays: their Cartesian product within a record."""
    out = df.select(*keep, *[F.col(p).alias(n) for n, p in arrays.items()])
    for n in arrays:
        out = out.withColumn(n, F.explode(n))
    return out


def unpivot_keyed_struct(df: DataFrame, map_col: str, keep: list[str], key_name: str = "key") -> DataFrame:
    """One row per entry of an object whose keys are data (read as a map)."""
    return df.select(*keep, F.explode(map_col).alias(key_name, "_value")).select(*keep, key_name, "_value.*")
