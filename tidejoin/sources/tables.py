"""The tables the jobs read, one parquet file or folder per table.

* ``order_log`` / ``tier_log``: raw topics, one row per log record
  (key, value, partition, offset, record_ts).
* ``placed_orders`` / ``tier_updates``: decoded replay input with an arrival ``seq``.
* ``customer_roster``: starting customer records.
* ``surge_orders`` / ``surge_tiers``: as the decoded tables, of a service with one very busy
  customer; both share one arrival ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "key STRING, value STRING, partition INT, offset BIGINT, record_ts TIMESTAMP"
ORDER_SCHEMA = ("order_id STRING, customer_id STRING, product_id STRING, amount DOUBLE, "
                "timestamp TIMESTAMP, record_ts TIMESTAMP, partition INT, seq BIGINT")
TIER_SCHEMA = ("customer_id STRING, tier STRING, timestamp TIMESTAMP, record_ts TIMESTAMP, "
               "partition INT, seq BIGINT")
ROSTER_SCHEMA = "customer_id STRING, tier STRING, timestamp TIMESTAMP"

SCHEMAS = {
    "order_log": LOG_SCHEMA,
    "tier_log": LOG_SCHEMA,
    "placed_orders": ORDER_SCHEMA,
    "tier_updates": TIER_SCHEMA,
    "customer_roster": ROSTER_SCHEMA,
    "surge_orders": ORDER_SCHEMA,
    "surge_tiers": TIER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; columns are selected by name so extra columns never leak in."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = [c.strip().split(" ")[0] for c in SCHEMAS[name].split(",")]
    return df.select(*cols)


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream (a stream needs the folder and a file filter)."""
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir)


def split_table(df: DataFrame, flag: str, path: str) -> DataFrame:
    """Write ``df`` in one pass to a new folder, one table for each value of the boolean column
    ``flag`` (``flag=true``, ``flag=false``), and return all rows as read back."""
    df.write.partitionBy(flag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
