"""Reading the text tables, and small column helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.session import checkpoint_dir, share_library
from tidejoin.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder: doc_id, text, lang, source, n_chars."""
    checkpoint_dir(spark)  # operators cut long plans there
    share_library(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def fold(key: Column, folds: int) -> Column:
    """A fixed fold number, 0 to ``folds - 1``, from the text form of a key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0)).cast("int")
