"""Read and write CSV reports that spreadsheets and other CSV readers can parse losslessly."""

from pyspark.sql import DataFrame, SparkSession

# Spark's defaults escape quotes with a backslash and trim values; RFC 4180 does neither.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(df: DataFrame, path: str) -> None:
    """Write a sorted DataFrame as CSV. Small reports produce one file; large ones span several, in file name order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by `write_report`. Unquoted empty fields are null; quoted ones are empty strings."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
        .schema(schema)
        .csv(path)
    )
