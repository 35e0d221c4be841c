"""The telemetry topic: a Kafka topic, or a folder of Parquet record files.

Both kinds hold records with the columns Spark's Kafka source returns
(``key, value, topic, partition, offset, timestamp, timestampType``), so a
job reads either one the same way.  Kafka assigns partitions and offsets
itself; a file topic numbers the records of each publish by the writing task
(``partition``) and a position above all earlier ones (``offset``), so
``(partition, offset)`` names one record.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.spec import TOPIC_SCHEMA

DEFAULT_TOPIC = "turbine-telemetry"


@dataclass(frozen=True)
class Topic:
    """Where telemetry messages live.

    ``fmt`` is ``"parquet"`` for a file topic at ``path`` (a folder, or one
    Parquet file for reading), or ``"kafka"`` with the broker settings in
    ``options`` (``kafka.bootstrap.servers`` and so on).
    """

    name: str = DEFAULT_TOPIC
    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def files(cls, path: str, name: str = DEFAULT_TOPIC) -> "Topic":
        return cls(name=name, path=path, fmt="parquet")

    @classmethod
    def kafka(cls, bootstrap_servers: str, name: str = DEFAULT_TOPIC, **options: str) -> "Topic":
        return cls(name=name, fmt="kafka",
                   options={"kafka.bootstrap.servers": bootstrap_servers, **options})

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def next_offset(spark: SparkSession, topic: Topic) -> int:
    """An offset above all that the file topic ``topic`` holds; 0 for a new one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic.path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0
    last = replay(spark, topic).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append one record per row of ``messages`` to ``topic``.

    ``messages`` has a ``value`` column (text or bytes) and optionally a
    ``key``; without one, records are keyless.  Delivery to Kafka is
    at-least-once; publishing the same rows twice stores them twice.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    value = F.col("value").cast("binary")
    if topic.is_kafka:
        writer = messages.select(key.alias("key"), value.alias("value")).write.format("kafka")
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.option("topic", topic.name).save()
        return
    first = next_offset(messages.sparkSession, topic)
    records = messages.select(
        key.alias("key"),
        value.alias("value"),
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").format(topic.fmt).save(topic.path)


def replay(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record of ``topic``, from the earliest to the latest, as a batch."""
    if topic.is_kafka:
        reader = spark.read.format("kafka")
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return (reader.option("subscribe", topic.name)
                      .option("startingOffsets", "earliest")
                      .option("endingOffsets", "latest")
                      .load())
    return spark.read.format(topic.fmt).schema(TOPIC_SCHEMA).load(topic.path)


def message_text(records: DataFrame) -> DataFrame:
    """``partition, offset, message``: each record's payload as UTF-8 text."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("message"))


def unique_records(records: DataFrame) -> DataFrame:
    """One record per message: producers may send a record again with the same key and value.

    Works on a stream too, across batches and restarts.  The state then holds a
    32-byte digest per message, not its text, and forgets none, so no copy is too
    late to be recognised and no late message is taken for one.  For topics of
    many millions of messages, let the session keep stream state in RocksDB.
    """
    def marked(column: str) -> Column:
        size = F.coalesce(F.octet_length(column), F.lit(-1)).cast("string").cast("binary")
        return F.concat(size, F.lit(b":"), F.coalesce(column, F.lit(b"")))

    digest = F.unhex(F.sha2(F.concat(marked("key"), marked("value")), 256))
    return records.withColumn("message_digest", digest).dropDuplicates(["message_digest"]).drop("message_digest")
