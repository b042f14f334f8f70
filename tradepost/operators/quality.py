"""Integrity checks of the shop tables: required values, duplicate keys and
broken references, plus the split of every table into clean and quarantined
rows.

The exports skip the live database's constraints, so these checks restate
them: NOT NULL, length limits and allowed values per column; primary and
unique keys; and the foreign keys between the ten tables.  Each check is one
pass over a table (rules are evaluated together into an array and exploded),
keys are counted with a partial aggregate, and references are anti-joins
against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.sources.tables import SCHEMAS, SHOP_TABLES, Shop, open_shop

# Columns that may be null; every other column of the ten tables is required.
NULLABLE = {
    "accounts": {"address", "current_balance", "is_seller"},
    "products": {"description", "image"},
    "inventory": {"owner_id"},
    "reviews": {"product_id", "seller_id"},
    "order_items": {"fulfillment_date"},
}
NULLABLE_TIMES = {"created_at", "updated_at", "added_at", "review_date", "voted_at", "order_date"}

# Longest allowed text per column, in characters.
MAX_LENGTH = {
    "email": 255, "password": 255, "image": 255,
    "first_name": 50, "last_name": 50,
    "category_name": 100, "product_name": 100,
    "status": 20, "order_status": 20,
}

# Allowed values of enumerated columns.
ALLOWED = {
    ("cart_items", "status"): ("in_cart", "saved_for_later"),
    ("shop_orders", "order_status"): ("Unfulfilled", "Fulfilled"),
    ("order_items", "status"): ("Unfulfilled", "Fulfilled"),
}

# Row keys used in reports; tables without an id use their natural key.
ROW_KEYS = {
    "cart_items": ["cart_id", "product_id", "seller_id"],
    "review_votes": ["user_id", "review_id"],
    "order_items": ["order_id", "product_id", "seller_id"],
}

# Primary and unique keys per table.
UNIQUE_KEYS = {
    "accounts": [["user_id"], ["email"]],
    "categories": [["category_id"], ["category_name"]],
    "products": [["product_id"]],
    "inventory": [["inventory_id"], ["seller_id", "product_id"]],
    "carts": [["cart_id"], ["user_id"]],
    "cart_items": [["cart_id", "product_id", "seller_id"]],
    "reviews": [["review_id"], ["user_id", "product_id"], ["user_id", "seller_id"]],
    "review_votes": [["user_id", "review_id"]],
    "shop_orders": [["order_id"]],
    "order_items": [["order_id", "product_id", "seller_id"]],
}

# Foreign keys: (table, column) -> (parent table, parent column).
REFERENCES = [
    ("products", "category_id", "categories", "category_id"),
    ("products", "owner_id", "accounts", "user_id"),
    ("inventory", "seller_id", "accounts", "user_id"),
    ("inventory", "owner_id", "accounts", "user_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("carts", "user_id", "accounts", "user_id"),
    ("cart_items", "cart_id", "carts", "cart_id"),
    ("cart_items", "product_id", "products", "product_id"),
    ("cart_items", "seller_id", "accounts", "user_id"),
    ("reviews", "user_id", "accounts", "user_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "seller_id", "accounts", "user_id"),
    ("review_votes", "user_id", "accounts", "user_id"),
    ("review_votes", "review_id", "reviews", "review_id"),
    ("shop_orders", "buyer_id", "accounts", "user_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "accounts", "user_id"),
]

_PROBLEM = "struct<rule:string,column_name:string,missing_id:bigint>"


def row_key(table: str) -> Column:
    """The row's first column as text, or its natural key joined by ':'."""
    cols = ROW_KEYS.get(table)
    if cols is None:
        return F.col(SCHEMAS[table].fieldNames()[0]).cast("string")
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _columns_of(df: DataFrame, table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c in df.columns]


def value_problems(df: DataFrame, table: str) -> Column:
    """Array of (rule, column) for every not-null, length or value rule the row breaks."""
    checks: list[Column] = []

    def problem(cond: Column, rule: str, col: str) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                     F.lit(None).cast("bigint").alias("missing_id")))

    for col in _columns_of(df, table):
        if col not in NULLABLE.get(table, set()) and col not in NULLABLE_TIMES:
            checks.append(problem(F.col(col).isNull(), "not_null", col))
        if col in MAX_LENGTH:
            checks.append(problem(F.length(F.col(col)) > MAX_LENGTH[col], "too_long", col))
        if (table, col) in ALLOWED:
            checks.append(problem(~F.col(col).isin(*ALLOWED[(table, col)]), "bad_value", col))
    if table == "reviews":
        checks.append(problem(~F.col("rating").between(1, 5), "bad_value", "rating"))
        both = F.col("product_id").isNotNull() & F.col("seller_id").isNotNull()
        neither = F.col("product_id").isNull() & F.col("seller_id").isNull()
        checks.append(problem(both | neither, "bad_value", "target"))
    if table == "review_votes":
        checks.append(problem(~F.col("vote_type").isin(1, -1), "bad_value", "vote_type"))
    if not checks:
        return F.array().cast(f"array<{_PROBLEM}>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _with_reference_problems(shop: Shop, df: DataFrame, table: str) -> DataFrame:
    """Add ``_refs``: one (broken_reference, column, value) per reference whose
    non-null value names no parent row."""
    refs = [r for r in REFERENCES if r[0] == table]
    flags = []
    for i, (_, col, parent, pcol) in enumerate(refs):
        keys = shop.table(parent).select(F.col(pcol).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull()).distinct()
        keys = keys.withColumn(f"_ok{i}", F.lit(True))
        df = df.join(keys, df[col] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        flags.append(
            F.when(
                F.col(col).isNotNull() & F.col(f"_ok{i}").isNull(),
                F.struct(F.lit("broken_reference").alias("rule"), F.lit(col).alias("column_name"),
                         F.col(col).cast("bigint").alias("missing_id")),
            )
        )
    refs_col = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast(f"array<{_PROBLEM}>")
    out = df.withColumn("_refs", refs_col)
    return out.drop(*[f"_ok{i}" for i in range(len(refs))])


def _with_duplicate_problems(df: DataFrame, table: str) -> DataFrame:
    """Add ``_dups``: one (duplicate_key, key name) per repeated key the row holds."""
    keys = UNIQUE_KEYS[table]
    flags = []
    for i, cols in enumerate(keys):
        name = ":".join(cols)
        counted = (
            df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*[F.col(c).alias(f"_d{i}_{c}") for c in cols], F.lit(True).alias(f"_dup{i}"))
        )
        cond = reduce(lambda a, b: a & b, [df[c] == counted[f"_d{i}_{c}"] for c in cols])
        df = df.join(counted, cond, "left").drop(*[f"_d{i}_{c}" for c in cols])
        flags.append(
            F.when(F.col(f"_dup{i}"), F.struct(F.lit("duplicate_key").alias("rule"), F.lit(name).alias("column_name"),
                                             F.lit(None).cast("bigint").alias("missing_id")))
        )
    out = df.withColumn("_dups", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return out.drop(*[f"_dup{i}" for i in range(len(keys))])


def check_required_values(spark: SparkSession, source) -> DataFrame:
    """Every (row, rule, column) where a row breaks a not-null, length or
    allowed-value rule; repeated rows give repeated reports."""
    shop = open_shop(spark, source)
    parts = []
    for table in SHOP_TABLES:
        df = shop.table(table)
        parts.append(
            df.select(
                F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
                F.explode(value_problems(df, table)).alias("p"),
            ).select("table_name", "row_key", F.col("p.rule").alias("rule"), F.col("p.column_name").alias("column_name"))
        )
    return reduce(DataFrame.unionByName, parts)


def check_duplicate_keys(spark: SparkSession, source) -> DataFrame:
    """Every primary or unique key value held by more than one row; keys with
    a null part never collide."""
    shop = open_shop(spark, source)
    parts = []
    for table in SHOP_TABLES:
        df = shop.table(table)
        for cols in UNIQUE_KEYS[table]:
            value = F.concat_ws(":", *[F.col(c).cast("string") for c in cols])
            parts.append(
                df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                .groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
                .select(
                    F.lit(table).alias("table_name"), F.lit(":".join(cols)).alias("key_name"),
                    value.alias("key_value"), "row_count",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_references(spark: SparkSession, source) -> DataFrame:
    """Every (row, reference) whose non-null value names a missing parent row."""
    shop = open_shop(spark, source)
    parts = []
    for table, col, parent, pcol in REFERENCES:
        child = shop.table(table).where(F.col(col).isNotNull())
        parents = shop.table(parent).select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = child.join(parents, child[col] == parents["_pk"], "left_anti")
        parts.append(
            orphans.select(
                F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.lit(col).alias("column_name"),
                F.col(col).cast("bigint").alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def classify_rows(shop: Shop, table: str) -> DataFrame:
    """The table's rows with ``problems``: every rule each row breaks (empty
    when the row is clean)."""
    df = shop.table(table)
    cols = df.columns
    checked = _with_duplicate_problems(_with_reference_problems(shop, df, table), table)
    problems = F.concat(value_problems(df, table), F.col("_refs"), F.col("_dups"))
    return checked.select(*cols, problems.alias("problems"))


def validate_snapshot(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Split every table into clean rows (written unchanged as the new table)
    and quarantined rows (written with every rule they break), and report the
    counts per table.  ``target`` defaults to a folder under the session's
    checkpoint folder."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    shop = open_shop(spark, source)
    out = target or new_run_folder(spark, scratch_path(spark, "validated"))
    rows = []
    for table in SHOP_TABLES:
        classified = classify_rows(shop, table)
        path = f"{out}/{table}.checked.parquet"
        classified.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        clean = written.where(F.size("problems") == 0).drop("problems")
        bad = written.where(F.size("problems") > 0)
        clean.write.mode("overwrite").parquet(f"{out}/clean/{table}.parquet")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{table}.parquet")
        counts = written.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.size("problems") == 0).alias("rows_clean"),
            F.count_if(F.size("problems") > 0).alias("rows_quarantined"),
        ).first()
        rows.append((table, counts["rows_in"], counts["rows_clean"], counts["rows_quarantined"]))
    return spark.createDataFrame(
        rows, "table_name string, rows_in bigint, rows_clean bigint, rows_quarantined bigint"
    )


CHECK_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{':'.join(cols)}' AS key_name,
               {" || ':' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)} AS key_value, COUNT(*) AS row_count
        FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)}
        GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"""
    for t, keys in UNIQUE_KEYS.items()
    for cols in keys
)


def _sql_row_key(table: str) -> str:
    cols = ROW_KEYS.get(table)
    if cols is None:
        return f"CAST({SCHEMAS[table].fieldNames()[0]} AS VARCHAR)"
    return " || ':' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols)


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {_sql_row_key(t)} AS row_key, '{c}' AS column_name, {c} AS missing_id
        FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for t, c, p, pc in REFERENCES
)


def _required_values_sql() -> str:
    parts = []
    for table in SHOP_TABLES:
        key = _sql_row_key(table)
        for col in SCHEMAS[table].fieldNames():
            if col not in NULLABLE.get(table, set()) and col not in NULLABLE_TIMES:
                parts.append(f"SELECT '{table}', {key}, 'not_null', '{col}' FROM {table} WHERE {col} IS NULL")
            if col in MAX_LENGTH:
                parts.append(
                    f"SELECT '{table}', {key}, 'too_long', '{col}' FROM {table} WHERE length({col}) > {MAX_LENGTH[col]}"
                )
            if (table, col) in ALLOWED:
                values = ", ".join(f"'{v}'" for v in ALLOWED[(table, col)])
                parts.append(f"SELECT '{table}', {key}, 'bad_value', '{col}' FROM {table} WHERE {col} NOT IN ({values})")
    parts.append(
        f"SELECT 'reviews', {_sql_row_key('reviews')}, 'bad_value', 'rating' FROM reviews WHERE rating NOT BETWEEN 1 AND 5"
    )
    parts.append(
        f"SELECT 'reviews', {_sql_row_key('reviews')}, 'bad_value', 'target' FROM reviews "
        "WHERE (product_id IS NULL) = (seller_id IS NULL)"
    )
    parts.append(
        f"SELECT 'review_votes', {_sql_row_key('review_votes')}, 'bad_value', 'vote_type' FROM review_votes "
        "WHERE vote_type NOT IN (1, -1)"
    )
    return (
        "SELECT * FROM (" + " UNION ALL ".join(parts) + ") t(table_name, row_key, rule, column_name)"
    )


CHECK_REQUIRED_VALUES_SQL = _required_values_sql()
