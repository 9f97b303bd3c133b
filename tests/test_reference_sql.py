"""Every job with reference SQL returns the same bag of rows as DuckDB.

Run over the copy of the tables that holds nulls, repeated rows and repeated
keys, and over the smallest scale."""

from __future__ import annotations

import os

import pytest

from dagpress.functions.text import display_utf8
from dagpress.plans import  reports, tables
from tests.oracle import assert_same


def shown(name: bytes) -> str:
    """A name with ``?`` for each byte that is not part of a valid UTF-8 sequence."""
    return name.decode("utf-8", "surrogateescape").translate({0xDC00 + byte: "?" for byte in range(128, 256)})


def test_invalid_bytes_are_shown_one_by_one(spark):
    names = [b"a\xe2\x82z", b"\xff\xfe", "x\ufffd".encode() + b"\xc3", "d\u00e9j\u00e0".encode(), b"", b"\xf0\x9f\x98\x80\xed\xa0\x80"]
    df = spark.createDataFrame([(n,) for n in map(bytearray, names)], "name binary")
    assert [r[0] for r in df.select(display_utf8("name")).collect()] == list(map(shown, names))


def test_top_file_names_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    from tests.oracle import duckdb_rows

    _, rows = duckdb_rows(data_dir, tables.DIRECTORY_ENTRY_TABLE_SQL)
    targets = {}
    for _, name, _, target, _ in rows:
        targets.setdefault(bytes(name), set()).add(target)
    ranked = sorted(targets.items(), key=lambda kv: (-len({t for t in kv[1] if t is not None}), kv[0]))[:10]
    want = [
        (i + 1, shown(n), n, len({t for t in ts if t is not None}))
        for i, (n, ts) in enumerate(ranked)
    ]
    got = [(r.rank, r.name, bytes(r.name_bytes), r.target_count) for r in reports.top_file_names(spark, data_dir).collect()]
    assert sorted(got) == want
