"""Projections and row filters that shape raw nested tables for the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_columns(df: DataFrame, parents: Sequence[str] | None = None, sep: str = "_") -> DataFrame:
    """Replace each struct column by its leaves, named ``parent<sep>child``.

    Non-struct columns are kept in place. A null parent gives null leaves.
    Only the listed parents are flattened (all struct columns by default).
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        is_struct = isinstance(field.dataType, T.StructType)
        if is_struct and (parents is None or field.name in parents):
            for child in field.dataType.fields:
                cols.append(F.col(f"`{field.name}`.`{child.name}`").alias(f"{field.name}{sep}{child.name}"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def select_paths(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Project to named nested paths: ``{"airline_alias": "airline.alias", ...}``.

    Column pruning reaches the Parquet scan as a nested read schema, so the
    other leaves are never read.
    """
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in any listed column.

    Empty text and marker texts such as ``nan`` are values and stay.
    """
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def drop_sentinels(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` equals one of ``values`` exactly.

    The match is case-sensitive and whole-value; nulls stay (they are
    :func:`drop_incomplete`'s concern).
    """
    c = F.col(column)
    return df.where(~F.coalesce(c.isin(*values), F.lit(False)))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose a declared schema: fields in order, cast to their types.

    Undeclared columns are dropped. A declared column that is missing raises
    instead of being filled with nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"declared columns missing from input: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def carry_partition_key(df: DataFrame, key: str = "t", copy: str = "tid", restore: bool = False) -> DataFrame:
    """Keep a copy of the partition key inside the rows, or restore the key from it.

    A writer partitioned by ``key`` removes it from the files; the copy lets
    a reader of a single partition folder get the key back.
    """
    if restore:
        return df.drop(key).withColumnRenamed(copy, key) if key in df.columns else df.withColumnRenamed(copy, key)
    return df.withColumn(copy, F.col(key))
