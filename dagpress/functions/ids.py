"""Persistent identifiers: ``swh:1:<type>:<40 lower-case hex>``.

All builders are null-preserving: a null hash gives a null id (``concat``, not
``concat_ws``, which would silently drop the null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PREFIX = "swh:1:"


def lower_hex(c: Column | str) -> Column:
    """Lower-case hex of a binary column; null stays null."""
    return F.lower(F.hex(F.col(c) if isinstance(c, str) else c))


def object_id(node_type: str | Column, hash_hex: Column) -> Column:
    """``swh:1:<type>:<hex>`` from a three-letter type and a hex hash."""
    t = F.lit(node_type) if isinstance(node_type, str) else node_type
    return F.concat(F.lit(ID_PREFIX), t, F.lit(":"), hash_hex)


def origin_hash(url: Column | str) -> Column:
    """Lower-case hex SHA-1 of the url's UTF-8 bytes."""
    u = F.col(url) if isinstance(url, str) else url
    return F.sha1(u.cast("binary"))


def origin_id(url: Column | str) -> Column:
    """Persistent id of an origin, from its url."""
    return object_id("ori", origin_hash(url))


def id_type(node_id: Column | str) -> Column:
    """Three-letter type of a persistent id (``ori``, ``snp``, ...)."""
    c = F.col(node_id) if isinstance(node_id, str) else node_id
    return F.substring(c, 7, 3)


def id_field(node_id: Column | str, n: int) -> Column:
    """The n-th (1-based) ``:``-separated field of an id, null when missing."""
    c = F.col(node_id) if isinstance(node_id, str) else node_id
    return F.try_element_at(F.split(c, ":"), F.lit(n))


def parse_id(node_id: Column | str) -> list[Column]:
    """(prefix, version, type, hash): text before the first, second and third
    ``:``, then everything after the third.  Missing parts are null; no
    trimming or case folding."""
    c = F.col(node_id) if isinstance(node_id, str) else node_id
    parts = F.split(c, ":", 4)
    return [
        F.try_element_at(parts, F.lit(1)).alias("prefix"),
        F.try_element_at(parts, F.lit(2)).alias("version"),
        F.try_element_at(parts, F.lit(3)).alias("type"),
        F.try_element_at(parts, F.lit(4)).alias("hash"),
    ]


def target_node_type(target_type: Column | str) -> Column:
    """Node type of a branch or release target type; null when unknown."""
    t = F.col(target_type) if isinstance(target_type, str) else target_type
    return (
        F.when(t == "revision", "rev")
        .when(t == "release", "rel")
        .when(t == "directory", "dir")
        .when(t == "content", "cnt")
        .when(t == "snapshot", "snp")
    )


def entry_node_type(entry_type: Column | str) -> Column:
    """Node type of a directory entry type (file, dir, rev); null when unknown."""
    t = F.col(entry_type) if isinstance(entry_type, str) else entry_type
    return F.when(t == "file", "cnt").when(t == "dir", "dir").when(t == "rev", "rev")
