"""Runs an incremental step on every micro-batch of a stream with exactly-once semantics.

Streams have no watermark, because corrections and duplicates can arrive arbitrarily late and must still be processed.
Spark may replay a micro-batch after a failure; the store detects replays by batch id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketry.plans.incremental import Step, apply_once
from basketry.sources.scratch import materialize
from basketry.sources.store import Batch, Store


def start_stream(
    rows: DataFrame,
    store: Store,
    step: Step,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``step`` on each micro-batch of ``rows``. A restarted stream resumes from its checkpoint in the store."""

    def run_step(store: Store, batch: Batch, batch_df: DataFrame) -> None:
        # Steps read their input several times, and get better query plans in the store's session than in the stream's.
        step(store, batch, materialize(batch_df, store.spark))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(f"stream-{batch_id}"):
            # An upstream stateful operator only commits its state if its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        apply_once(store, f"stream-{batch_id}", run_step, batch_df)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_writer(writer, f"{store.root}/_stream", every)


def start_writer(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start the query with a trigger interval such as '1 minute' or, without one, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()
