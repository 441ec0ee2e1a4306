"""Helpers for writing input tables and comparing results."""

import gzip
import io
import uuid
import warnings
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelyard.definitions import get_definition_sql
from reelyard.schemas import INPUT_TABLES

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def append_rows(folder, name, rows):
    """Append dict rows to an input table as a single Parquet file."""
    columns = (column.split() for column in INPUT_TABLES[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **tables):
    """Write all input tables to a data folder and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_reference_sql(folder, name=None, statement=None):
    """Run the SQL definition ``name``, or a custom ``statement``, on a data folder in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return connection.execute(statement or get_definition_sql(name)).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows):
    """Convert a DataFrame or a list of tuples to a multiset, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def evaluate_column(spark, column, values, schema="value string"):
    """Evaluate a column expression on each value or tuple of values and return the results in input order."""
    rows = [
        (index, *(value if isinstance(value, tuple) else (value,)))
        for index, value in enumerate(values)
    ]
    results_df = (
        spark.createDataFrame(rows, f"index int, {schema}")
        .coalesce(1)
        .select("index", column)
    )
    return [result for _, result in sorted(results_df.collect())]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def build_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def gzip_compress(content):
    return gzip.compress(content.encode() if isinstance(content, str) else content)
