"""Lossless reading and writing of delimited text extracts.

An unquoted empty field is null and ``""`` is the empty string. Whitespace is never trimmed, and
values containing quotes, delimiters or line breaks are quoted according to RFC 4180.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "damaged_line"

# Multiline CSV files are not splittable, so each must be small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str, delimiter: str = ",") -> None:
    """Write a flat table to a new folder as delimited files, each with a header."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    writer = string_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(folder, sep=delimiter, lineSep="\n", **_CSV_OPTIONS)


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    delimiter: str = ",",
    line_separator: str = "\n",
) -> DataFrame:
    """Read the columns of ``schema`` as raw strings, so no value is lost to a failed cast.

    The read fails if a file's header does not match the declared columns in order. Records with
    too few or too many fields are retained, with their raw text in ``damaged_line``.
    """
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, CORRUPT_RECORD_COLUMN)
        ]
    )
    return spark.read.csv(
        paths,
        schema=string_schema,
        sep=delimiter,
        lineSep=line_separator,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Spark reads even quoted values as null if they match nullValue, so use a unique sentinel.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
