"""Files that tasks write to and read from the shared folder directly.

Formats that Spark has no writer for (packed token ids, web archives) are
written by the tasks themselves, through the store's own file system, under
names that no two task attempts share.  A table of the finished files is
written by Spark: it lists those of successful attempts only, and readers open
no others, so lost executors and repeated tasks leave nothing wrong behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradepost.session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own, not yet made, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A file name for the running task's attempt, with the file system and path to open it by."""
    task = TaskContext.get()
    name = f"part-{task.partitionId() if task else 0:05d}-{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return name, store, f"{path}/{name}"


def one_task_each(files: DataFrame, key: str) -> DataFrame:
    """The rows of a file table, dealt out so that about as many tasks read as there are files."""
    return files.repartitionByRange(max(1, files.count()), key)


def written(table: DataFrame, path: str, **options: str) -> DataFrame:
    """``table`` written to ``path`` (with the writer's ``options``) and read
    again: made once, its size known, safe from lost executors."""
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
