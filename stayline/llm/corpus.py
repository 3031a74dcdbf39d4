"""Column expressions and helpers shared by all operators on document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.sources.inputs import input_path

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def row_key() -> Column:
    """Build a non-null join key whose text hash distinguishes rows with duplicate or null ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def words(text: Column) -> Column:
    """Tokenise text into runs of letters and digits, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def pack_rows(docs: DataFrame, *helper_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with the helper columns."""
    return docs.select(F.struct("*").alias("row"), *helper_columns)


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Restore the original columns of rows packed by ``pack_rows``."""
    return packed.select("row.*")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
