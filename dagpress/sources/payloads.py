"""Raw journal messages to typed objects.

A raw message is ``(topic, log_partition, log_offset, msg_key, value)`` where
``value`` is a JSON payload: binary fields in base64, instants in epoch
microseconds, snapshot branches as an array of ``{name, target,
target_type}`` (a map with binary keys cannot be read from JSON).  Decoding is
one ``from_json`` with the fixed schema of the object type, run inside the
JVM; a caller with another wire format plugs its own decoder in with
``mapInArrow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.schemas import LOG_SCHEMAS, TOPIC_LOGS

# Object fields carried as epoch microseconds in payloads.
MICROSECOND_FIELDS = {"date"}


def payload_schema(topic: str) -> str:
    """DDL of the JSON payload of ``topic`` (the log schema minus message
    columns, instants as bigint microseconds)."""
    ddl = LOG_SCHEMAS[TOPIC_LOGS[topic]]
    fields = ddl.split(", ", 3)[3]  # drop msg_key, log_partition, log_offset
    if topic in ("origin_visit", "origin_visit_status"):
        fields = fields.replace("date timestamp", "date bigint")
    return fields


def payload_columns(topic: str) -> list[str]:
    from pyspark.sql.types import _parse_datatype_string

    return [f.name for f in _parse_datatype_string(payload_schema(topic)).fields]


def decode_journal(raw: DataFrame) -> DataFrame:
    """Every message of ``raw`` with its topic, key, partition, offset and typed object.

    The object is in the column named after the topic; the other topics' columns are null,
    and all are for a topic that has no schema."""
    message = ["topic", "msg_key", "log_partition", "log_offset"]
    value = F.col("value").cast("string")
    decoded = raw.select(
        *message, *(F.when(F.col("topic") == t, F.from_json(value, payload_schema(t))).alias(t) for t in TOPIC_LOGS)
    )
    return decoded.withColumns(
        {t: F.col(t).withField("date", F.timestamp_micros(f"{t}.date")) for t in ("origin_visit", "origin_visit_status")}
    )


def decode_payloads(raw: DataFrame, topic: str) -> DataFrame:
    """Typed objects of ``topic`` with their key, partition and offset."""
    decoded = raw.where(F.col("topic") == topic).select(
        "msg_key",
        "log_partition",
        "log_offset",
        F.from_json(F.col("value").cast("string"), payload_schema(topic)).alias("_obj"),
    )
    cols = []
    for name in payload_columns(topic):
        c = F.col(f"_obj.{name}")
        if name in MICROSECOND_FIELDS and topic in ("origin_visit", "origin_visit_status"):
            c = F.timestamp_micros(c)
        cols.append(c.alias(name))
    return decoded.select("msg_key", "log_partition", "log_offset", *cols)
