"""Unbounded reads of a topic or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.sources.topic import Topic
from gustline.spec import TOPIC_SCHEMA

# Files taken into one micro-batch of a file stream.  Bounding the batch keeps
# a first run over a large backlog from becoming one huge job, and bounds the
# work a failed batch repeats.
FILES_PER_TRIGGER = 1000
OFFSETS_PER_TRIGGER = 10_000_000

# Spark forgets, and then skips, files older than this next to the newest one.
OLDEST_FILE = "36500d"


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is one file, else ``(path, None)``.

    Spark's file stream source watches folders; one file is watched through
    its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of a folder (or one file) as they appear, oldest first.

    No file is too old to be read: restored and late copies count as new.
    """
    folder, name = _split_file(spark, path)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", OLDEST_FILE)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_options(topic: Topic, starting: str = "earliest", max_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka stream of ``topic``, its micro-batches bounded."""
    return {**topic.options, "subscribe": topic.name, "startingOffsets": starting,
            "maxOffsetsPerTrigger": str(max_per_trigger or OFFSETS_PER_TRIGGER)}


def subscribe(spark: SparkSession, topic: Topic, starting: str = "earliest",
              max_per_trigger: int | None = None) -> DataFrame:
    """Read ``topic`` without end, from its earliest record on first start.

    Later starts resume from the query's checkpoint.  ``max_per_trigger``
    bounds a micro-batch: offsets for Kafka (``OFFSETS_PER_TRIGGER`` when not given), files
    for a file topic (``FILES_PER_TRIGGER`` when not given).
    """
    if topic.is_kafka:
        return spark.readStream.format("kafka").options(**kafka_options(topic, starting, max_per_trigger)).load()
    return stream_files(spark, topic.path, TOPIC_SCHEMA, topic.fmt, max_per_trigger or FILES_PER_TRIGGER)


def stream_table(spark: SparkSession, path: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream a table's files; the schema is taken from the table as it is now."""
    schema = spark.read.format(fmt).load(path).schema
    return stream_files(spark, path, schema, fmt, max_files_per_trigger)
