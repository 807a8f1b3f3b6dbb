"""Streaming readers for landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources import schemas


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` of a folder of tables, or the files landing in ``folder``, with ``table``'s schema.

    Without ``pattern``, ``folder`` holds the table as ``<table>.parquet``, a
    file or a directory of part files. With one (such as ``*.parquet``), the
    matching files of ``folder`` are the table. Files are taken oldest first,
    ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # Streams take a directory or a glob, not the path of a file; the braces make it a glob of one name.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}.parquet}}")
