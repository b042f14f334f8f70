"""Write small hand-made shop tables to a folder for tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tradepost.sources.tables import SCHEMAS

_ARROW = {
    "long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"), "decimal": pa.decimal128(10, 2),
}


def write_tables(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every shop table (empty unless given) plus the command log."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        arrow_schema = pa.schema([(f.name, _ARROW[f.dataType.typeName()]) for f in schema.fields])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(cols, schema=arrow_schema), os.path.join(folder, f"{name}.parquet"))
    return folder
