"""Loading raw exports and publishing complete snapshots.

A snapshot is a folder holding one ``<table>.parquet`` folder per table.  A
job writes all its tables into a staging folder it made itself and then
renames that folder to the snapshot name in one step, so readers never see a
half-written snapshot; a job stopped midway leaves only its own staging folder
behind and simply runs again from the start.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType

from tradepost.sources.tables import SCHEMAS, SHOP_TABLES, table_path

# Values for columns that an export leaves out, as the live schema fills them.
COLUMN_DEFAULTS = {
    ("accounts", "current_balance"): 0,
    ("accounts", "is_seller"): False,
    ("inventory", "quantity"): 0,
    ("inventory", "unit_price"): 0,
    ("reviews", "upvotes"): 0,
    ("reviews", "downvotes"): 0,
    ("cart_items", "quantity"): 1,
    ("cart_items", "status"): "in_cart",
    ("shop_orders", "order_status"): "Unfulfilled",
    ("order_items", "status"): "Unfulfilled",
}
# Columns left null when absent, whatever their type.
STAYS_NULL = {("order_items", "fulfillment_date")}
# New ids given on load to tables that export without one.
LOAD_IDS = {"order_items": "order_item_id", "review_votes": "vote_id"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def new_run_folder(spark: SparkSession, root: str) -> str:
    """A fresh, unique folder name under ``root`` for one run's output."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Make a fully written staging folder visible under its final name."""
    fs, src = _hadoop_fs(spark, staging)
    _, dst = _hadoop_fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"snapshot {final} already exists; snapshots are never overwritten")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")


def _unchanged(raw: DataFrame, name: str, kind: DataType) -> Column:
    """The column as ``kind``.  A cast that would round or cut a number fails,
    be it given as a number or as text."""
    value = F.col(name).cast(kind)
    given = raw.schema[name].dataType
    if given == kind or not isinstance(given, (NumericType, StringType)) or not isinstance(kind, NumericType):
        return value
    lost = F.raise_error(F.concat(F.lit(f"{name} cannot hold "), F.col(name).cast("string"))).cast(kind)
    if isinstance(given, StringType):
        given = DecimalType(38, 18)
    same = value.cast(given) == F.col(name).cast(given)
    return F.when(F.col(name).isNull() | same, value).otherwise(lost)


def read_raw(spark: SparkSession, folder: str, table: str, load_time) -> DataFrame:
    """Read one raw export by its fixed schema.  Present columns are cast to
    their documented types, and a value that the type cannot hold unchanged
    fails the read; absent columns take the shop's defaults."""
    from tradepost.functions.columns import ts_ntz

    raw = spark.read.parquet(table_path(folder, table))
    present = set(raw.columns)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(_unchanged(raw, field.name, field.dataType).alias(field.name))
        elif (table, field.name) in COLUMN_DEFAULTS:
            cols.append(F.lit(COLUMN_DEFAULTS[(table, field.name)]).cast(field.dataType).alias(field.name))
        elif field.dataType.typeName() == "timestamp_ntz" and (table, field.name) not in STAYS_NULL:
            cols.append(ts_ntz(load_time).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def assign_load_ids(df: DataFrame, name: str) -> DataFrame:
    """Give every row a distinct bigint id (exact repeats included).  The id
    encodes the task and the row's place in it, so no shuffle or single task
    is needed; a rerun may number rows differently."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def load_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: str | None = None,
) -> DataFrame:
    """Load the ten raw tables by their fixed schemas, give order lines and
    votes their ids, and publish all ten together as one new snapshot.

    ``target`` is the snapshot folder to create; by default a new folder under
    the session's checkpoint folder.  Absent times become ``load_time``, by
    default the time (UTC) at which this load starts.  Returns (table_name, row_count).
    """
    from tradepost.session import scratch_path

    load_time = load_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    final = target or new_run_folder(spark, scratch_path(spark, "snapshots"))
    if path_exists(spark, final):
        raise FileExistsError(f"snapshot {final} already exists; snapshots are never overwritten")
    staging = f"{final.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    counts = []
    for table in SHOP_TABLES:
        df = read_raw(spark, source, table, load_time)
        if table in LOAD_IDS:
            df = assign_load_ids(df, LOAD_IDS[table])
        df.write.mode("errorifexists").parquet(table_path(staging, table))
        counts.append((table, spark.read.parquet(table_path(staging, table)).count()))
    publish(spark, staging, final)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> dict[str, int]:
    """Write a set of tables as one new snapshot folder, published last."""
    if path_exists(spark, target):
        raise FileExistsError(f"snapshot {target} already exists; snapshots are never overwritten")
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    counts = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(staging, name))
        counts[name] = spark.read.parquet(table_path(staging, name)).count()
    publish(spark, staging, target)
    return counts


# Rows per table that a load publishes: every row read is written.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SHOP_TABLES
)
