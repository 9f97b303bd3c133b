"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states independently, over the raw journal tables, what a
job returns; tests run it with DuckDB and compare.  ``kept(log)`` is the
deduplicated log: the lowest-offset message of each (partition, key).
"""


def kept(log: str) -> str:
    return (
        f"(SELECT * FROM {log} QUALIFY row_number() OVER "
        f"(PARTITION BY log_partition, msg_key ORDER BY log_offset) = 1)"
    )


def instant(d: str) -> str:
    """Instant of a date struct: epoch 0 when seconds overflow."""
    s = f"{d}.timestamp.seconds"
    us = f"coalesce({d}.timestamp.microseconds, 0)"
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN {s} BETWEEN -62135596800 AND 253402300799 "
        f"THEN make_timestamp({s} * 1000000 + {us}) AT TIME ZONE 'UTC' "
        f"ELSE make_timestamp(0::BIGINT) AT TIME ZONE 'UTC' END)"
    )


def raw_offset(d: str) -> str:
    o = f"{d}.offset"
    neg = f"({o} < 0 OR ({o} = 0 AND coalesce({d}.negative_utc, false)))"
    legacy = (
        f"printf('%s%02d%02d', CASE WHEN {neg} THEN '-' ELSE '+' END, "
        f"abs({o}::BIGINT) // 60, abs({o}::BIGINT) % 60)::BLOB"
    )
    return (
        f"(CASE WHEN {d} IS NULL THEN NULL WHEN {d}.offset_bytes IS NOT NULL "
        f"THEN {d}.offset_bytes WHEN {o} IS NULL THEN NULL ELSE {legacy} END)"
    )


def offset_minutes(d: str) -> str:
    r = f"hex({raw_offset(d)})"
    # byte i of the raw offset is a digit 0x3N; N sits at hex position 2i+2
    d1, d2, d3, d4 = (f"(substr({r}, {2 * i + 2}, 1)::INT)" for i in range(1, 5))
    value = f"(({d1} * 10 + {d2}) * 60 + {d3} * 10 + {d4})"
    return (
        f"(CASE WHEN {d} IS NULL THEN NULL "
        f"WHEN regexp_full_match(coalesce({r}, ''), '(2B|2D)(3[0-9]){{4}}') "
        f"THEN (CASE WHEN substr({r}, 1, 2) = '2D' THEN -1 ELSE 1 END) * {value} "
        f"ELSE 0 END)::SMALLINT"
    )
