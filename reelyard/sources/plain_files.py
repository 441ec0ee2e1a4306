"""Read exports and dumps from plain files with Spark's built-in CSV and XML sources.

The readers produce the input tables ``movie_records`` and ``abstract_docs``. Gzip files are decompressed
automatically. Unlike landing directory scans, they do not report corruption: a corrupt file either fails
the job or yields partial results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from reelyard.operators.ordering import with_row_number
from reelyard.schemas import INPUT_TABLES, RECORD_COLUMNS

# Fields may span lines and escape quotes by doubling them. A file whose header differs from the first fails the job.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
}


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read movie CSV files with identical headers, numbering the records by file path and line order.

    The eight ``RECORD_COLUMNS`` are required. Other ``movie_records`` columns are filled with null if missing.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(location)
    if missing := [column for column in RECORD_COLUMNS if column not in raw_df.columns]:
        raise ValueError(f"The header in {location} lacks {', '.join(missing)}")
    record_no, *columns = StructType.fromDDL(INPUT_TABLES["movie_records"]).fieldNames()
    projection = [
        column if column in raw_df.columns else lit(None).cast("string").alias(column)
        for column in columns
    ]
    # Multi-line CSV files are not splittable, so one task reads each file and its row ids follow line order.
    indexed_df = raw_df.select(
        "_metadata.file_path", monotonically_increasing_id().alias("line"), *projection
    )
    return with_row_number(indexed_df, ["file_path", "line"], record_no).select(
        record_no, *columns
    )


def read_dump(spark: SparkSession, location: str) -> DataFrame:
    """Read the title, URL and abstract of every ``doc`` element from XML files."""
    return spark.read.xml(
        location, rowTag="doc", schema=INPUT_TABLES["abstract_docs"], mode="FAILFAST"
    )


READERS = {"movie_records": read_export, "abstract_docs": read_dump}
