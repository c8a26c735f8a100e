"""Loading the job inputs from a data folder (one parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidejoin.functions.wire import ORDER_RECORD, TIER_RECORD, decode
from tidejoin.sources.tables import read_table


def placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "placed_orders")


def tier_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tier_updates")


def customer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_roster")


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def tier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tier_log")


def decoded_orders(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Valid order records of the raw order log, copies included (ids: partition, seq)."""
    return decode(order_log(spark, data_dir), ORDER_RECORD, on_error=on_error)


def decoded_tiers(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Valid tier-change records of the raw tier log, copies included."""
    return decode(tier_log(spark, data_dir), TIER_RECORD, on_error=on_error)
