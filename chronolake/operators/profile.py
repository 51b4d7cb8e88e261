"""Table profiles: per column its type, row count and count of present values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _present(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count(F.when(c.isNotNull() & ~F.isnan(c), F.lit(1)))
    return F.count(c)


def profile_table(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None,
                  with_position: bool = False) -> DataFrame:
    """One row per (group and) column: column_name, data_type, n_rows, n_non_null.

    A value is present when it is neither null nor NaN; empty text counts as
    present. All counts come from a single aggregation, which Spark computes
    partially on every task before the shuffle; the result is then unpivoted.
    """
    fields = [f for f in df.schema.fields if f.name not in by and (columns is None or f.name in columns)]
    if columns is not None:
        order = {n: i for i, n in enumerate(columns)}
        fields.sort(key=lambda f: order[f.name])
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [_present(f).alias(f"__c{i}") for i, f in enumerate(fields)]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(fields)
    ])
    out = grouped.select(*by, F.col("__n").alias("n_rows"), F.inline(entries))
    cols = list(by) + (["position"] if with_position else []) + ["column_name", "data_type", "n_rows", "n_non_null"]
    return out.select(*cols)
