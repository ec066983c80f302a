"""Month lineage read from a monthly file key such as
`year=2024/month=01/yellow_tripdata_2024-01.parquet`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_PATTERN = r"year=(\d{4})"
MONTH_PATTERN = r"month=(\d{2})"


def _extract_or_null(text: Column, pattern: str) -> Column:
    value = F.regexp_extract(text, pattern, 1)
    return F.when(value != "", value)


def file_year(source_file: Column) -> Column:
    """The four digits after `year=`, as text; null when absent or null."""
    return _extract_or_null(source_file, YEAR_PATTERN)


def file_month(source_file: Column) -> Column:
    """The two digits after `month=`, as text; null when absent or null."""
    return _extract_or_null(source_file, MONTH_PATTERN)
