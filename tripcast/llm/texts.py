"""Reading corpus tables and splitting their texts into words, natively."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters outside space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BREAKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_of(text: Column, symbols: str) -> Column:
    """How many of the given ASCII characters a text holds."""
    rest = text
    for symbol in symbols:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def hash_split(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: CRC-32 of its id as text, modulo `folds`.
    A null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
