"""The change topic as a stream: Kafka, or a folder of envelope files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedlane import schema as S


def kafka_source_options(bootstrap_servers: str, topic: str = S.TOPIC, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic from the earliest retained offset."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
    opts.update(extra)
    return opts


def topic_stream(spark: SparkSession, folder: str | None = None, topic: str = S.TOPIC,
                 file_glob: str | None = None, kafka_options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                 headers: bool = False) -> DataFrame:
    """Envelope rows of one topic as a stream, from the earliest offset.

    With ``kafka_options`` the Kafka source subscribes to ``topic``;
    otherwise the parquet files in ``folder`` (matching ``file_glob``) are the
    topic, each new file arriving as new messages.  A backlog is read in
    micro-batches of at most ``max_bytes_per_trigger`` or so many
    files, one file at least; Kafka's option for this is ``maxOffsetsPerTrigger``.
    ``headers`` adds the message headers.
    """
    if kafka_options:
        kafka_options = {**kafka_options, "includeHeaders": "true"} if headers else kafka_options
        return spark.readStream.format("kafka").options(**kafka_options).load()
    reader = spark.readStream.schema(T.StructType([*S.ENVELOPE.fields, S.HEADERS]) if headers else S.ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder).filter(F.col("topic") == topic)


def responses_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved API responses as a stream of files with the responses schema."""
    reader = spark.readStream.schema(S.RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
