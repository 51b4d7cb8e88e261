"""chronolake: build, refresh and replicate time-partitioned Parquet lakes on Spark.

Every operator is a plain function that takes and returns DataFrames (or
writes one), so they compose with ``DataFrame.transform`` and stay inside
Catalyst. Jobs that write take their target paths as arguments.
"""

from chronolake.settings import ORIGIN, FEED_SCHEMAS, ACCELERATIONS_SCHEMA, LOCATIONS_SCHEMA, MESSAGE_SCHEMA

__all__ = ["ORIGIN", "FEED_SCHEMAS", "ACCELERATIONS_SCHEMA", "LOCATIONS_SCHEMA", "MESSAGE_SCHEMA"]
