"""Publishing framed messages to a topic.

With Kafka options the rows go to the brokers (one keyless message per
row). Without them the topic is a Parquet folder with Kafka's record
columns, which :func:`repolens.sources.topics.read_topic` reads like any
other topic. Feed one folder either by batches or by a stream, not by both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.schemas import TOPIC_TABLES
from repolens.session import path_exists
from repolens.sources.tables import table_path
from repolens.streaming.landing import overwrite_batch, start_batches

# Spark numbers the rows of each task in the low 33 bits.
_ROW_BITS = 33


def topic_path(topics_root: str, topic: str) -> str:
    return table_path(topics_root, TOPIC_TABLES.get(topic, topic))


def topic_records(df: DataFrame, topic: str, value_col: str = "value", first: int = 0,
                  order: str | None = None) -> DataFrame:
    """Rows of ``df`` as topic records with offsets from ``first`` on.

    Each task fills a partition of its own. With ``order``, a column that numbers
    the rows from 1, all go to partition 0 and their offsets follow it.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    partition: Column = F.spark_partition_id() if order is None else F.lit(0)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).alias("value"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
        (F.lit(first).cast("bigint") + (row if order is None else F.col(order) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offset(spark: SparkSession, path: str) -> int:
    """One more than the largest offset in a topic folder, 0 for a new topic."""
    if not path_exists(spark, path):
        return 0
    last = spark.read.parquet(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_topic(df: DataFrame, topic: str, *, topics_root: str | None = None,
                  kafka_options: dict[str, str] | None = None, value_col: str = "value",
                  order: str | None = None) -> None:
    """Append every row's ``value`` to ``topic`` as one keyless message."""
    if kafka_options is not None:
        (df.select(F.col(value_col).alias("value")).write.format("kafka")
           .options(**kafka_options).option("topic", topic).save())
        return
    if topics_root is None:
        raise ValueError("give either topics_root or kafka_options")
    path = topic_path(topics_root, topic)
    first = next_offset(df.sparkSession, path)
    topic_records(df, topic, value_col, first, order).write.mode("append").parquet(path)


def publish_stream(sdf: DataFrame, topic: str, checkpoint: str, *, topics_root: str | None = None,
                   kafka_options: dict[str, str] | None = None, value_col: str = "value",
                   trigger: dict | None = None):
    """Continuously publish a stream's ``value`` column to ``topic``.

    The checkpoint makes a restart resume after the last published batch. In a
    topic folder a batch that is published again replaces itself, offsets included.
    """
    if kafka_options is not None:
        return (sdf.select(F.col(value_col).alias("value")).writeStream.format("kafka").options(**kafka_options)
                .option("topic", topic).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    if topics_root is None:
        raise ValueError("give either topics_root or kafka_options")
    path = topic_path(topics_root, topic)

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(topic_records(batch, topic, value_col, batch_id << _ROW_BITS), path, batch_id)

    return start_batches(sdf, publish, checkpoint, trigger)
