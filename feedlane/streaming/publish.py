"""Publishing change records from saved API responses to the topic, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlane import schema as S
from feedlane.functions import messages as M
from feedlane.operators.responses import complete_records, encode, once_per_request
from feedlane.sinks.topic import Topic, header_value, kafka_frame, to_envelope, write
from feedlane.streaming.ingest import start


def messages_from_responses(responses: DataFrame, topic: Topic, first_only: bool = False) -> DataFrame:
    """Envelope rows for every complete record (or only record 0) of each response."""
    return to_envelope(encode(complete_records(responses, first_only)), topic)


def publish(responses: DataFrame, topic: Topic, first_only: bool = False) -> None:
    """Batch publish: each request once, bad bodies and incomplete records skipped."""
    write(messages_from_responses(once_per_request(responses), topic, first_only), topic)


def publish_stream(responses: DataFrame, topic: Topic, checkpoint: str, first_only: bool = False,
                   trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep publishing as new saved responses arrive.

    A request saved twice is published once: the stream remembers request
    ids in its state store, which therefore grows with the requests.  The file
    sink commits each batch with the checkpoint, so a restart neither repeats
    nor loses messages; Kafka may get a batch again after a failure.
    """
    distinct = responses.dropDuplicates(["request_id"])
    envelope = messages_from_responses(distinct, topic, first_only)
    if topic.kafka_options:
        writer = (kafka_frame(envelope).writeStream.format("kafka").options(**topic.kafka_options)
                  .option("topic", topic.name))
    else:
        writer = envelope.writeStream.format("parquet").option("path", topic.folder)
    return start(writer.option("checkpointLocation", checkpoint), trigger, available_now)


def published(messages: DataFrame) -> DataFrame:
    """Published messages read back: source request and position, and the nine wire values."""
    rows = messages.select(
        header_value("request_id").cast("bigint").alias("request_id"),
        header_value("position").cast("int").alias("position"), M.wire_struct(F.col("value").cast("string")).alias("_wire"))
    wire = F.col("_wire")
    values = [M.whole_number(wire[k], "bigint").alias(k) if k in S.INT_FIELDS else wire[k].alias(k) for k in S.WIRE_KEYS]
    return rows.select("request_id", "position", F.inline(F.array(F.struct(*values))))
