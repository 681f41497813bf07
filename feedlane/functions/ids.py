"""Row identifiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stable_uid(topic: Column, partition: Column, offset: Column) -> Column:
    """Replay-stable id: hex SHA-256 of 'topic:partition:offset'.

    The same message read again gets the same id; a resent copy at another
    offset gets a different one.
    """
    key = F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))
    return F.sha2(key, 256)


def record_uid(request_id: Column, position: Column) -> Column:
    """Id of the record that a message was made from, the same however often it is sent; NULL if unknown.

    Ids of neighbouring requests lie close together, so that reads can skip the files of others.
    """
    return F.concat(F.lit("record-"), F.lpad(request_id, 20, "0"), F.lit("-"), F.lpad(position, 6, "0"))


def random_uid() -> Column:
    """A random UUID per row; a replayed message gets a new one."""
    return F.expr("uuid()")

