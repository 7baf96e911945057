"""Joins on a key and a time tolerance."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, last, lit, pmod, struct

from basketry.operators.skew import join_lookup


def join_latest_within(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each row to the latest event with the same key that is at most ``tolerance`` before or after it.

    A range join would pair every row of a hot key with every nearby event. Instead, the distinct timestamps of each key
    are unioned with its events in time buckets as wide as the range, and the last event is forward-filled per bucket.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    bucket_width = 2 * tolerance_micros + 1
    bucket_start = col("_at") - pmod("_at", lit(bucket_width))

    probes = (
        df.select(key, row_time_col)
        .dropna()
        .distinct()
        .withColumn("_at", _to_epoch_micros(row_time_col) + tolerance_micros)
    )
    bucketed_events = (
        events.distinct()
        .select(
            key,
            _to_epoch_micros(event_time_col).alias("_at"),
            struct(*events.drop(key).columns).alias("_event"),
        )
        .withColumn(
            "_bucket", explode(array(bucket_start, bucket_start + bucket_width))
        )
    )
    window = Window.partitionBy(key, "_bucket").orderBy("_at", col("_event").isNull())
    last_event = last("_event", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        bucketed_events.unionByName(
            probes.withColumn("_bucket", bucket_start), allowMissingColumns=True
        )
        .withColumn("_event", last_event)
        .filter(
            col(row_time_col).isNotNull()
            & (col("_at") - _to_epoch_micros(f"_event.{event_time_col}") < bucket_width)
        )
    )
    return join_lookup(
        df, matches.select(key, row_time_col, "_event.*"), [key, row_time_col], "left"
    )


def _to_epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch, regardless of the session time zone."""
    since_epoch = col(column) - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
