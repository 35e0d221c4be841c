"""Checkpointed stream sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.sources.tables import DEFAULT_FORMAT


def _with_trigger(writer, trigger: str | None):
    """``available_now`` processes what is there and stops; ``"10 seconds"`` runs on a timer."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = DEFAULT_FORMAT,
                  trigger: str | None = "available_now", partition_by: Sequence[str] = (),
                  query_name: str | None = None) -> StreamingQuery:
    """Append each micro-batch of ``df`` to the table at ``path``.

    Progress is kept in ``checkpoint``: a restart with the same checkpoint
    continues after the last committed batch, so every record lands once.
    Give each stream its own table folder and checkpoint.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
                .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _with_trigger(writer, trigger).start(path)


def snapshot_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = DEFAULT_FORMAT,
                    trigger: str | None = "available_now",
                    query_name: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` equal to the full current result of an aggregate stream.

    Runs the aggregate in complete mode: the state store holds one running
    aggregate per key, and every micro-batch replaces the table with the
    updated result.  The result has one row per key, so it stays small next
    to the stream.  A batch replayed after a failure rewrites the same rows.
    A Parquet overwrite is not atomic, so a reader racing a batch may see the
    table empty; with ``fmt="delta"`` each replacement is one commit.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(path)

    writer = (df.writeStream.outputMode("complete")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    return _with_trigger(writer, trigger).start()


def folded_stream(df: DataFrame, fold: Callable[[DataFrame, DataFrame | None], DataFrame],
                  report: Callable[[DataFrame], DataFrame], path: str, state: str, checkpoint: str,
                  fmt: str = DEFAULT_FORMAT, trigger: str | None = "available_now",
                  query_name: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` equal to ``report`` of what the whole stream folds into.

    ``fold`` joins a micro-batch with what earlier ones folded into, None at
    first; the result should be far smaller than the stream.  It is stored in
    one of two folders of ``state`` in turn, so a batch that is repeated after a
    failure finds what it started from.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.format(fmt).load(f"{state}/{(epoch_id - 1) % 2}") if epoch_id else None
        fold(batch, known).write.format(fmt).mode("overwrite").save(f"{state}/{epoch_id % 2}")
        report(spark.read.format(fmt).load(f"{state}/{epoch_id % 2}")).write.format(fmt).mode("overwrite").save(path)

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if query_name:
        writer = writer.queryName(query_name)
    return _with_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded (``available_now``) stream to finish; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    return query

