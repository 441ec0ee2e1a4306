"""Read the raw input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.schemas import INPUT_TABLES

# A stream processes a backlog in micro-batches of this size, and checkpoints after each.
BYTES_PER_BATCH = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
