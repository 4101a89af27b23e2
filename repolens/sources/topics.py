"""Topic readers.

A topic reader returns Kafka's record layout: ``key, value, topic,
partition, offset, timestamp, timestampType``. With Kafka options the
records come from the brokers; without them, from a message table (a
Parquet dataset with the same columns), which is how topics are replayed
and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.schemas import TOPIC_TABLES
from repolens.sources.tables import read_stream_table, read_table


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    root: str | None = None,
    stream: bool = True,
    kafka_options: dict[str, str] | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read one topic from its earliest offset, as a stream or a batch.

    ``kafka_options`` (for example ``{"kafka.bootstrap.servers": ...}``)
    selects the Kafka source, which needs the spark-sql-kafka package on the
    classpath. Otherwise ``root`` holds the topic's message table.
    """
    if kafka_options is not None:
        reader = spark.readStream if stream else spark.read
        return (
            reader.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    if root is None:
        raise ValueError("give either root or kafka_options")
    table = TOPIC_TABLES.get(topic, topic)
    if stream:
        return read_stream_table(spark, root, table)
    return read_table(spark, root, table)
