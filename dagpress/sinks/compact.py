"""Compaction: merge the many files of one table into at most n files.

All input schemas are compared first, from the file footers, by a Spark job
over the file list (one task per group of files, reading footers only), so a
table with many thousands of files is checked in parallel.  Any difference
fails the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dagpress.session import _hadoop_path, list_files

FILE_BYTES = 128 * 1024 * 1024  # compressed; the task that writes a file reads several times as much


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.orc as orc

    for batch in batches:
        out = []
        for path in batch["path"]:
            fs, inner = pafs.FileSystem.from_uri(path)
            with fs.open_input_file(inner) as handle:
                out.append(str(orc.ORCFile(handle).schema))
        yield pd.DataFrame({"path": batch["path"], "schema": out})


def input_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, schema)`` for every ORC file under ``folder``."""
    files = list_files(spark, folder)
    paths = spark.createDataFrame(pd.DataFrame({"path": files}), "path string")
    parallelism = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    return paths.repartition(parallelism).mapInPandas(_footer_schemas, "path string, schema string")


def file_count(spark: SparkSession, folder: str, file_bytes: int = FILE_BYTES) -> int:
    """How many files of about ``file_bytes`` the table at ``folder`` fills."""
    fs, path = _hadoop_path(spark, folder)
    return max(1, -(-fs.getContentSummary(path).getLength() // file_bytes))


def compact_orc(spark: SparkSession, folder: str, out: str, files: int | None = None) -> str:
    """Rewrite the table at ``folder`` into at most ``files`` files at ``out``,
    keeping every row (duplicates included).  Raises if schemas differ.

    One task writes each file, so by default their number follows the table's size."""
    if files is None:
        files = file_count(spark, folder)
    if files < 1:
        raise ValueError("files must be at least 1")
    schemas = input_schemas(spark, folder).select("schema").distinct().limit(2).collect()
    if len(schemas) > 1:
        raise ValueError(f"input files under {folder} have different schemas")
    data = spark.read.orc(folder)
    data.repartition(files).write.mode("overwrite").option("compression", "zstd").orc(out)
    return out
