"""Publishing wire messages to the change topic.

Two transports share one envelope: Kafka itself (``kafka_options`` holding
at least ``kafka.bootstrap.servers``), or a topic folder of parquet files with
the Kafka envelope columns, which Spark reads back as a batch or a stream.
Messages carry no key; ``request_id`` and ``position`` of the source record
travel as message headers, so a reader can trace every message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from feedlane import schema as S


@dataclass
class Topic:
    """A topic: its name and either a folder of envelope files or Kafka options."""
    name: str = S.TOPIC
    folder: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.folder and not self.kafka_options:
            raise ValueError("a topic needs a folder or Kafka options")


def _header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def to_envelope(encoded: DataFrame, topic: Topic, sent: Column | None = None) -> DataFrame:
    """Encoded rows (request_id, position, value) as topic envelope rows.

    For the folder transport the partition is the record's position and the
    offset its request_id, so every message has a place of its own.
    """
    sent = F.current_timestamp() if sent is None else sent
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.col("position").cast("int").alias("partition"),
        F.col("request_id").cast("long").alias("offset"),
        sent.alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.array(_header("request_id", F.col("request_id")), _header("position", F.col("position"))).alias("headers"),
    )


def kafka_frame(envelope: DataFrame) -> DataFrame:
    """The columns Spark's Kafka writer takes."""
    return envelope.select("key", "value", "headers")


def write(envelope: DataFrame, topic: Topic) -> None:
    """Batch publish."""
    if topic.kafka_options:
        kafka_frame(envelope).write.format("kafka").options(**topic.kafka_options).option(
            "topic", topic.name).save()
    else:
        envelope.write.mode("append").parquet(topic.folder)


def header_value(name: str) -> Column:
    """Text of one message header."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.get(hit, 0)["value"].cast("string")


def read_back(spark, topic: Topic) -> DataFrame:
    """Published messages of a topic folder (batch)."""
    return spark.read.parquet(topic.folder).filter(F.col("topic") == topic.name)
