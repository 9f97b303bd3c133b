"""Byte-string helpers that stay inside Spark's JVM expressions.

Names in the archive are raw bytes, often not UTF-8.  Casting binary to string
keeps the bytes as they are and the byte-oriented string functions
(``substring_index``, ``contains``, ``startswith``) then work on raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid UTF-8 sequences, each byte written as the ISO-8859-1 character of its value.
UTF8_SEQUENCES = "|".join(
    (
        r"[\x00-\x7F]",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    )
)


def display_utf8(c: Column | str) -> Column:
    """Bytes shown as UTF-8 text, each byte outside a valid sequence shown as ``?``."""
    b = F.col(c) if isinstance(c, str) else c
    s = b.cast("string")
    marked = F.regexp_replace(F.decode(b, "ISO-8859-1"), rf"\G((?:{UTF8_SEQUENCES})*+)[\x80-\xFF]", "$1?")
    return F.when(F.is_valid_utf8(s), s).otherwise(F.encode(marked, "ISO-8859-1").cast("string"))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z of a binary value, leaving every other
    byte untouched (``lower`` would also fold non-ASCII letters and rewrite
    invalid UTF-8).  Works on the hex form, one byte pair at a time."""
    b = F.col(c) if isinstance(c, str) else c
    h = F.hex(b)
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.length(h) / 2 - 1, F.lit(-1)).cast("int")),
        lambda i: F.substring(h, i * 2 + 1, 2),
    )
    lowered = F.transform(
        pairs,
        lambda p: F.when(
            (p >= F.lit("41")) & (p <= F.lit("5A")),
            F.concat(F.when(p < F.lit("50"), F.lit("6")).otherwise(F.lit("7")), F.substring(p, 2, 1)),
        ).otherwise(p),
    )
    return F.when(F.length(h) == 0, b).otherwise(F.unhex(F.array_join(lowered, "")))


def file_extension(name: Column | str) -> Column:
    """Bytes after the last ``.`` of a name, ASCII letters lower-cased, when
    that ``.`` is neither the first nor the last byte; otherwise empty."""
    b = F.col(name) if isinstance(name, str) else name
    s = b.cast("string")
    tail = F.substring_index(s, ".", -1)
    n = F.octet_length(b)
    tail_len = F.octet_length(tail.cast("binary"))
    has_dot = s.contains(".")
    dot_pos = n - tail_len - 1  # 0-based byte position of the last dot
    ok = has_dot & (dot_pos > 0) & (tail_len > 0)
    return F.when(ok, ascii_lower(tail.cast("binary"))).otherwise(F.lit(b"").cast("binary"))
