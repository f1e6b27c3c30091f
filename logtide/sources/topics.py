"""Message-topic sources and sinks in the shape of the stored topic tables.

On a cluster with the Kafka connector, topics stream in as
``topic, kafka_partition, kafka_offset, arrival_time, value`` - the same
columns as the ``shipper_messages`` and ``envelopes`` tables - so every job
takes either a topic stream or a folder of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(
    spark: SparkSession,
    brokers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fmt: str = "kafka",
) -> DataFrame:
    """Stream a comma-separated list of topics as shipper-message rows (keys ignored)."""
    reader = (
        spark.readStream.format(fmt)
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_envelope_topic(spark: SparkSession, brokers: str, topic: str, **kw) -> DataFrame:
    """Stream the unified envelope topic as envelope rows."""
    return read_topics(spark, brokers, topic, **kw).drop("topic")


def publish_envelopes(envelopes: DataFrame, brokers: str, topic: str, fmt: str = "kafka") -> None:
    """Write envelope values to the unified topic, without keys (batch write)."""
    envelopes.select(F.col("value").cast("string").alias("value")).write.format(fmt).option(
        "kafka.bootstrap.servers", brokers
    ).option("topic", topic).save()
