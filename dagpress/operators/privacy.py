"""Privileged mode: people are cut to a bounded size and pseudonymised.

A person is ``struct<fullname, name, email>``.  A full name longer than
32,000 bytes is cut to its first 32,000 bytes and its parsed name and email
are dropped.  The public tables then carry only the SHA-256 of the (cut) full
name; the lookup from hash to full name is kept apart in the person table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex

FULLNAME_LIMIT = 32000  # bytes


def truncate_person(person: Column | str) -> Column:
    p = F.col(person) if isinstance(person, str) else person
    cut = F.struct(
        F.substring(p["fullname"], 1, FULLNAME_LIMIT).alias("fullname"),
        F.lit(None).cast("binary").alias("name"),
        F.lit(None).cast("binary").alias("email"),
    )
    return F.when(p.isNull(), F.lit(None)).when(
        F.octet_length(p["fullname"]) > FULLNAME_LIMIT, cut
    ).otherwise(p)


def pseudonym(person: Column | str) -> Column:
    """32-byte SHA-256 digest of the cut full name; null person stays null."""
    p = truncate_person(person)
    return F.unhex(F.sha2(p["fullname"], 256))


def people(revisions: DataFrame | None, releases: DataFrame | None) -> DataFrame:
    """``(object_type, id, role, person)`` for every non-null person."""
    frames = []
    if revisions is not None:
        frames.append(
            revisions.select(
                F.lit("revision").alias("object_type"),
                "id",
                F.explode(
                    F.array(
                        F.struct(F.lit("author").alias("role"), F.col("author").alias("person")),
                        F.struct(F.lit("committer").alias("role"), F.col("committer").alias("person")),
                    )
                ).alias("p"),
            ).select("object_type", "id", "p.role", "p.person")
        )
    if releases is not None:
        frames.append(
            releases.select(
                F.lit("release").alias("object_type"),
                "id",
                F.lit("author").alias("role"),
                F.col("author").alias("person"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("person").isNotNull())


def truncated_people(revisions: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per non-null person with its cut full name, name and email."""
    return people(revisions, releases).select(
        "object_type",
        lower_hex("id").alias("id"),
        "role",
        truncate_person("person").alias("p"),
    ).select("object_type", "id", "role", "p.fullname", "p.name", "p.email")


def pseudonymized(revisions: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per revision and release with author and committer digests."""
    rev = revisions.select(
        F.lit("revision").alias("object_type"),
        lower_hex("id").alias("id"),
        pseudonym("author").alias("author"),
        pseudonym("committer").alias("committer"),
    )
    rel = releases.select(
        F.lit("release").alias("object_type"),
        lower_hex("id").alias("id"),
        pseudonym("author").alias("author"),
        F.lit(None).cast("binary").alias("committer"),
    )
    return rev.unionByName(rel)


def person_table(revisions: DataFrame, releases: DataFrame) -> DataFrame:
    """Distinct cut full names with their SHA-256.  ``distinct`` runs as a
    two-phase aggregate, so a very frequent identity is collapsed map-side."""
    names = people(revisions, releases).select(
        truncate_person("person")["fullname"].alias("fullname")
    )
    return (
        names.where(F.col("fullname").isNotNull())
        .distinct()
        .select("fullname", F.unhex(F.sha2("fullname", 256)).alias("sha256_fullname"))
    )


def pseudonymize_objects(objects: DataFrame, topic: str) -> DataFrame:
    """Replace the people of revisions or releases by their digest (carried in
    ``fullname`` so that projections publish the digest); null stays null."""
    roles = {"revision": ["author", "committer"], "release": ["author"]}.get(topic, [])
    for role in roles:
        objects = objects.withColumn(
            role,
            F.when(F.col(role).isNull(), F.lit(None)).otherwise(
                F.struct(
                    pseudonym(role).alias("fullname"),
                    F.lit(None).cast("binary").alias("name"),
                    F.lit(None).cast("binary").alias("email"),
                )
            ),
        )
    return objects
