"""How a reading's device time relates to the tenth named by its key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.functions.timekeys import key_tick, origin_ntz
from chronolake.settings import ORIGIN

TICK_MICROS = 100_000

# Relative rank accuracy of the quantile sketches: 1 / 10000 of the row count.
QUANTILE_ACCURACY = 10_000


def _offset_micros(recorded_at: str, origin: _dt.datetime) -> Column:
    return F.timestamp_diff("MICROSECOND", origin_ntz(origin), F.col(recorded_at))


def with_timeliness(df: DataFrame, t: str = "t", recorded_at: str = "recorded_at",
                    origin: _dt.datetime = ORIGIN) -> DataFrame:
    """Add ``timeliness`` (no_time, late, ahead, on_time) and ``lateness`` seconds for late rows."""
    d = _offset_micros(recorded_at, origin)
    start = key_tick(t) * F.lit(TICK_MICROS)
    cls = (
        F.when(F.col(recorded_at).isNull() | (d < 0), F.lit("no_time"))
        .when(d < start, F.lit("late"))
        .when(d >= start + F.lit(TICK_MICROS), F.lit("ahead"))
        .otherwise(F.lit("on_time"))
    )
    lateness = F.when(cls == "late", (start - d) / F.lit(1_000_000.0))
    return df.withColumn("timeliness", cls).withColumn("lateness", lateness)


def timeliness_counts(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n_rows and the count of each timeliness class."""
    c = F.col("timeliness")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(c == "on_time", 1)).alias("n_on_time"),
        F.count(F.when(c == "late", 1)).alias("n_late"),
        F.count(F.when(c == "ahead", 1)).alias("n_ahead"),
        F.count(F.when(c == "no_time", 1)).alias("n_no_time"),
    )


def quantile_summary(df: DataFrame, by: list[str], value: str, n_name: str, max_name: str,
                     probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per group: exact count and max of non-null ``value`` and approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch per task, so no group is
    ever gathered whole; each quantile is a value of some row.
    """
    q = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    out = df.groupBy(*by).agg(F.count(value).alias(n_name), q.alias("__q"), F.max(value).alias(max_name))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(*by, n_name, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)],
                      F.col(max_name).cast("double").alias(max_name))
