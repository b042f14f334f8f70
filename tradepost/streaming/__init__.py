"""Structured Streaming jobs over order lines and the command log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Bytes of files that one micro-batch takes unless the caller says how many files.
BATCH_BYTES = 512 << 20


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files.

    Every micro-batch joins stored tables, so its cost hardly depends on how few
    rows it brings.  By default it takes as many files as make ``BATCH_BYTES``:
    a table cut into many small files needs no more batches than one in few.

    A table written by Spark is a folder of part files and is streamed as
    is; a table kept as one file is streamed from its folder with a file-name
    filter, so new files landing next to it are picked up the same way.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
