"""Web archive (WARC) files: writing records and assembling them into captures.

A crawler stores one capture as several records: the request it sent, the response
it got (or a revisit record, where the same payload is stored already) and metadata.
``WARC-Concurrent-To`` headers tie them together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.llm.tokens import arrow_schema
from dagpress.operators.traversal import connected_components
from dagpress.session import durable

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD = """record_type string, record_id string, concurrent_to array<string>, refers_to string,
target_uri string, content_type string, payload_digest string, http_head string, payload binary"""


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: 20 bits at a time."""
    digits = F.sha1(data)
    parts = [
        F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)
    ]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32)


def mark_revisits(
    captures: DataFrame, key: str, digest: str, size: str, least_bytes: int = 0
) -> DataFrame:
    """``captures`` with column ``revisit_of``: the smallest ``key`` with the same payload.

    It is null for that capture itself and for payloads under ``least_bytes``.  Only keys
    and digests that repeat are joined, so one payload behind many captures costs a small
    row each."""
    slim = captures.where(F.col(size) >= least_bytes).select(
        F.col(key).alias("_key"), F.col(digest).alias("_digest")
    )
    first = slim.groupBy("_digest").agg(F.min("_key").alias("revisit_of"), F.count("*").alias("_n"))
    again = (
        slim.join(first.where("_n > 1"), "_digest")
        .where(F.col("_key") > F.col("revisit_of"))
        .select("_key", "revisit_of")
        .distinct()
    )
    return captures.join(again, captures[key] == again["_key"], "left").drop("_key")


def write_warc(records: DataFrame, path: str) -> None:
    """Write one gzip-compressed WARC 1.1 file per partition of ``records``.

    Columns are those of RECORD; nulls leave a header out and count as empty content.  A
    record's block is ``http_head`` (an HTTP message's start line and headers, without the
    blank line) followed by ``payload``, or the payload alone.  A date may be given in
    ``date``."""
    head = F.coalesce(F.concat("http_head", F.lit("\r\n\r\n")), F.lit(""))
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    length = F.octet_length(head) + F.octet_length(payload)
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    date = F.col("date") if "date" in records.columns else F.lit("1970-01-01T00:00:00Z")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        header("WARC-Date", date),
        header("WARC-Target-URI", F.regexp_replace("target_uri", "[\r\n]", "")),
        F.coalesce(F.array_join(F.transform("concurrent_to", lambda c: header("WARC-Concurrent-To", F.concat(F.lit("<"), c, F.lit(">")))), ""), F.lit("")),
        header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("Content-Type", F.col("content_type")),
        header("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        head,
        payload,
    )
    # Every record ends in two line ends: the separator that the text writer adds.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed WARC file, as rows of RECORD.

    ValueError where a record is broken or cut off."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        fields, concurrent = {}, []
        for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
            if name.lower() == "warc-concurrent-to":  # the one header that may be repeated
                concurrent.append(value.strip().strip("<>"))
        start = end + 4
        at = start + int(fields["content-length"])
        if at > len(data):
            raise ValueError("a WARC record is cut off")
        block = data[start:at]
        bare = lambda name: fields[name].strip("<>") if name in fields else None
        kind = fields.get("content-type", "")
        head = None
        if kind.startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
        digest = fields.get("warc-payload-digest")
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": bare("warc-record-id"),
            "concurrent_to": concurrent or None,
            "refers_to": bare("warc-refers-to"),
            "target_uri": bare("warc-target-uri"),
            "content_type": kind or None,
            "payload_digest": digest.partition(":")[2] if digest else None,
            "http_head": None if head is None else head.decode("utf-8", "replace"),
            "payload": block,
        }
        while data.startswith(b"\r\n", at):
            at += 2


def read_warc(spark: SparkSession, path: str, batch_bytes: int = 8_000_000) -> DataFrame:
    """All records of the WARC files under ``path``, gzip-compressed or not: rows of RECORD.

    A task holds one file at a time, so files should be of some tens of MB."""
    schema = arrow_schema(RECORD)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    rest, data = data, b""
                    while rest:  # one gzip member per file or per record
                        member = zlib.decompressobj(31)
                        data += member.decompress(rest) + member.flush()
                        rest = member.unused_data
                rows, size = [], 0
                for row in parse_records(data):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``requests``, ``metadata``.

    Records belong together where either names the other in ``concurrent_to``, also by way
    of further records.  ``response`` is the response or revisit record, and ``capture_id``
    its id; ``requests`` and ``metadata`` are arrays of all such records.  Where several
    responses belong together, each has a row with the same arrays.  Without any,
    ``response`` is null and the smallest record id names the capture.  Each struct holds
    all columns of ``records``, so leave out payloads that aren't needed before calling this."""
    links = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b")).where("a IS NOT NULL")
    links = durable(links)
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(links, nodes)
    whole = F.struct(*records.columns)
    of_type = lambda *kinds: F.sort_array(F.collect_list(F.when(F.col("record_type").isin(*kinds), whole)))
    return (
        records.where(F.col("record_type").isin("response", "revisit", "request", "metadata"))
        .join(groups, F.col("record_id") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "record_id").alias("group"))
        .agg(
            F.min("record_id").alias("first_id"), of_type("response", "revisit").alias("responses"),
            of_type("request").alias("requests"), of_type("metadata").alias("metadata"),
        )
        .select("first_id", F.explode_outer("responses").alias("response"), "requests", "metadata")
        .select(F.coalesce("response.record_id", "first_id").alias("capture_id"), "response", "requests", "metadata")
    )
