"""Running streaming queries: named jobs with checkpoints, sinks, and end of input.

A job runs under a name. Its offsets and state live in ``<root>/<name>/checkpoint``
and its results in ``<root>/<name>/sink`` (written exactly once), so a
stopped job restarted under the same name goes on where it stopped: nothing is lost
or repeated. A checkpoint that does not fit the job (another plan or state layout)
makes Spark refuse to start it.

Input that has ended can be flushed: :func:`end_inputs` appends one sentinel record
far in the future to each input folder, which moves event time past every open
window; the sentinel itself never matches and is never emitted. The run that reads
the sentinel follows it with a micro-batch without data, in which the moved watermark
emits what was held back.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidejoin.functions.wire import ORDER_RECORD, TIER_RECORD, WireRecord, decode, validate
from tidejoin.operators.common import micros, to_micros
from tidejoin.operators.event_time import assign_anchored
from tidejoin.sources.logs import read_log, topic_name
from tidejoin.sources.tables import LOG_SCHEMA
from tidejoin.streaming.log_sink import log_sink

# Python steps of this module run on executors, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Commit interval of a continuously running job.
COMMIT_INTERVAL = "1 second"
# Time of the end-of-input sentinel: later than any real record.
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
INVALID_SCHEMA = f"topic STRING, {LOG_SCHEMA}, error STRING"


def job_paths(root: str, name: str) -> dict[str, str]:
    base = f"{root.rstrip('/')}/{name}"
    return {"checkpoint": f"{base}/checkpoint", "sink": f"{base}/sink",
            "quarantine": f"{base}/quarantine", "quarantine_checkpoint":
            f"{base}/quarantine-checkpoint", "table": f"{base}/table"}


def start(df: DataFrame, name: str, sink: str, checkpoint: str, fmt: str = "parquet",
          output_mode: str = "append", trigger: str = "availableNow",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          watermark_policy: str = "min") -> StreamingQuery:
    """Start a named streaming query; ``trigger`` is ``availableNow`` (process what is
    there, then stop) or ``interval`` (a micro-batch every commit interval, running
    until stopped).

    ``watermark_policy`` decides how the watermarks of several inputs combine: ``min``
    (default) waits for the slowest input, so a quiet input holds back unmatched rows of
    the other; ``max`` follows the fastest, as a single stream clock would, but drops
    the slower input's rows during a backfill.
    """
    if trigger not in ("availableNow", "interval"):
        raise ValueError(f"trigger must be availableNow or interval, not {trigger!r}")
    df.sparkSession.conf.set("spark.sql.streaming.multipleWatermarkPolicy", watermark_policy)
    writer = (df.writeStream.queryName(name.replace("-", "_"))
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    writer = (writer.trigger(availableNow=True) if trigger == "availableNow"
              else writer.trigger(processingTime=COMMIT_INTERVAL))
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(fmt).option("path", sink).start()


def run_until_done(df: DataFrame, name: str, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Run a query over all available input and wait for it to finish."""
    q = start(df, name, sink, checkpoint, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query {name} failed: {q.exception()}")
    return q


def stream_time(query: StreamingQuery) -> str | None:
    """The event-time watermark of a running or finished query, from its last progress."""
    progress = query.lastProgress
    if not progress:
        return None
    return progress.get("eventTime", {}).get("watermark") if isinstance(progress, dict) \
        else progress.eventTime.get("watermark")


def end_inputs(spark: SparkSession, folders: Sequence[str], schemas: Sequence[str | T.StructType],
               time_columns: Sequence[str]) -> None:
    """Append one end-of-input sentinel row to each input folder: all columns null
    except the time, set far in the future."""
    for folder, schema, time in zip(folders, schemas, time_columns):
        fields = spark.createDataFrame([], schema).schema.fields
        # One row, one file: a stream reading a file per micro-batch sees it at once.
        row = spark.range(1, numPartitions=1).select(
            *[(F.lit(END_OF_INPUT) if f.name == time else F.lit(None)).cast(f.dataType)
              .alias(f.name) for f in fields])
        row.write.mode("append").parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """A parquet folder read as a stream, files in the order they were added."""
    return spark.readStream.schema(schema).parquet(folder)


# --- the customer-orders jobs -------------------------------------------------------

def job_query(spark: SparkSession, kind: str, orders_log: DataFrame, tiers_log: DataFrame,
              window: str = "10 seconds", grace: str = "0 seconds",
              on_error: str = "skip") -> DataFrame:
    """The streaming plan of one customer-orders job over two streaming log frames."""
    from tidejoin.functions.orders import customer_order, pair
    from tidejoin.functions.wire import CUSTOMER_ORDER_RECORD, encode_pair, encode_value
    from tidejoin.operators.joins import table_join, window_join
    from tidejoin.streaming.joins import watermark_delay_ms
    ids = ["partition", "seq"]
    # End-of-input markers move event time but are not records.
    real = F.col("record_ts") < F.lit(END_OF_INPUT)
    if kind.startswith("stream-stream-"):
        # The watermark is set on the raw logs, so that an end-of-input marker record,
        # invalid by design, still moves event time before decoding drops it.
        delay = f"{watermark_delay_ms(window, grace)} milliseconds"
        orders = decode(orders_log.withWatermark("record_ts", delay).where(real), ORDER_RECORD,
                        on_error=on_error, source="orders")
        changes = decode(tiers_log.withWatermark("record_ts", delay).where(real), TIER_RECORD,
                         on_error=on_error, source="customers")
        how = {"inner": "inner", "left": "left", "outer": "full"}[kind.rsplit("-", 1)[1]]
        joiner = pair if how == "full" else customer_order
        rows = window_join(orders, changes, "customer_id", window=window, how=how, grace=grace,
                           left_id=ids, right_id=ids, joiner=joiner, watermarked=True)
        if how == "full":
            return rows.select("key", encode_pair(ORDER_RECORD, "order", TIER_RECORD, "customer")
                               .alias("value"), "record_ts")
    else:
        orders = decode(orders_log.where(real), ORDER_RECORD, on_error=on_error, source="orders")
        changes = decode(tiers_log.where(real), TIER_RECORD, on_error=on_error, source="customers")
        how = kind.rsplit("-", 1)[1]
        from tidejoin.streaming.joins import dedupe_arrivals
        orders = dedupe_arrivals(orders, ids)
        # A change that is delivered again must not bring an old tier back.
        changes = dedupe_arrivals(changes, ids)
        rows = table_join(orders, changes, "customer_id", how=how, lookup="as_of",
                          change_order=["seq", "partition"], result_source="record_ts",
                          joiner=customer_order)
    return rows.select(F.col("order_id").alias("key"),
                       encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts")


def _table_job(orders_log: DataFrame, tiers_log: DataFrame, kind: str, on_error: str, table: str,
               append: Callable[[DataFrame, int], None], invalid: str | None,
               ) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
    """A stream-table job for a sink that takes micro-batches: its stream, and the step that joins and appends one.

    Gives the rows of :func:`job_query`. The customers' current tiers are kept in a folded table at ``table``. Invalid
    records go to the folder ``invalid``, if there is one, so that no log is decoded twice.
    """
    from tidejoin.functions.orders import customer_order
    from tidejoin.functions.wire import CUSTOMER_ORDER_RECORD, encode_value
    from tidejoin.streaming.joins import join_by_batch

    def decoded(log: DataFrame, record: WireRecord, source: str) -> DataFrame:
        log = log.where(F.col("record_ts") < F.lit(END_OF_INPUT))
        if not invalid:
            return decode(log, record, on_error=on_error, source=source)
        raw = [F.when(F.col("error").isNotNull(), F.col(c)).alias(c) for c in ("key", "value")]
        return validate(log, record).select(*[f.column for f in record.fields], "record_ts", "partition",
                                            F.col("offset").alias("seq"), *raw, "error")

    def set_aside(rows: DataFrame, number: int) -> None:
        rows.select(F.when(F.col("__is_change"), "customers").otherwise("orders").alias("topic"), "partition",
                    F.col("seq").alias("offset"), "key", "value", "record_ts", "error").write.mode("append").parquet(invalid)

    def deliver(rows: DataFrame, number: int) -> None:
        append(rows.select(F.col("order_id").alias("key"), encode_value(CUSTOMER_ORDER_RECORD).alias("value"),
                           "record_ts"), number)

    return join_by_batch(
        decoded(orders_log, ORDER_RECORD, "orders"), decoded(tiers_log, TIER_RECORD, "customers"), "customer_id", table,
        deliver, how=kind.rsplit("-", 1)[1], ids=["partition", "seq"], change_order=["seq", "partition"],
        joiner=customer_order, set_aside=set_aside if invalid else None)


def end_logs(spark: SparkSession, folders: Sequence[str]) -> None:
    """Append an end-of-input marker to each folder: null key and value, partition -1, and a record time
    later than any real record."""
    for folder in folders:
        spark.range(1, numPartitions=1).select(
            F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"),
            F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
            F.lit(END_OF_INPUT).cast("timestamp").alias("record_ts")).write.mode("append").parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def check_job_settings(spark: SparkSession, folder: str, settings: dict[str, str]) -> None:
    """Record a job's settings beside its checkpoint on first start; on a restart,
    refuse to run when they differ, since the saved offsets and state belong to
    another plan."""
    import json
    wanted = json.dumps(settings, sort_keys=True)
    path = f"{folder}/settings"
    try:
        saved = [r.value for r in spark.read.text(path).collect()]
    except Exception:
        saved = []
    if not saved:
        spark.createDataFrame([(wanted,)], "value STRING").coalesce(1).write.mode(
            "errorifexists").text(path)
        return
    if saved[0] != wanted:
        raise ValueError(f"the saved state under {folder} belongs to a job with settings "
                         f"{saved[0]}, not {wanted}; use another job name or root")


def run_job(spark: SparkSession, kind: str, orders_source: str, tiers_source: str, root: str,
            name: str | None = None, trigger: str = "availableNow", fmt: str = "parquet",
            on_error: str = "skip", quarantine: bool = True,
            end_of_input: bool = False) -> dict:
    """Run customer-orders job ``kind`` under its name (``customer-orders-<kind>``),
    reading both logs from their earliest position and appending results to the
    job's output log, each at its own position, so another job can read it with
    :func:`read_log`. With ``fmt="kafka"`` the sources are topics and results go to the job's topic.
    In lenient mode invalid records go to a quarantine folder.

    ``end_of_input=True`` tells that no more records will come for this job, so that every
    unmatched row still waiting for its window is emitted. The marker for this lies in the job's own
    folder: other jobs on the same logs go on. A restart after the job has ended is refused,
    since event time has passed every later record; a run that failed while ending can be repeated.

    Returns the job's folders, and its streaming queries under ``queries``, through which
    a continuously running job is watched and stopped."""
    name = name or f"customer-orders-{kind}"
    base = f"{root.rstrip('/')}/{name}"
    paths: dict = job_paths(root, name)
    check_job_settings(spark, base, {"kind": kind, "on_error": on_error, "quarantine": str(quarantine),
                                     "orders": orders_source, "customers": tiers_source})
    ended = f"{base}/ended"
    if _exists(spark, ended):
        raise ValueError(f"the input of job {name} was ended; records that came since would all be "
                         "late. Use another job name or root")
    markers = [f"{base}/end/orders", f"{base}/end/customers"]
    if not _exists(spark, markers[1]):
        for folder in markers:
            spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(folder)
    end_of_input = end_of_input or not spark.read.parquet(markers[0]).isEmpty()
    if end_of_input:
        end_logs(spark, markers)
    orders_log, tiers_log = [
        read_log(spark, source, fmt=fmt, streaming=True).unionByName(stream_folder(spark, folder, LOG_SCHEMA))
        for source, folder in zip((orders_source, tiers_source), markers)]
    paths["output"] = topic_name(name) if fmt == "kafka" else f"{paths['sink']}/{topic_name(name)}"
    append = log_sink(paths["output"], fmt)
    quarantine = quarantine and on_error == "skip"
    invalid = f"{base}/invalid" if quarantine and kind.startswith("stream-table-") else None
    if invalid and not _exists(spark, invalid):
        spark.createDataFrame([], INVALID_SCHEMA).write.mode("append").parquet(invalid)
    if kind.startswith("stream-table-"):
        query, append = _table_job(orders_log, tiers_log, kind, on_error, paths["table"], append, invalid)
    else:
        query = job_query(spark, kind, orders_log, tiers_log, on_error=on_error)
    runner = run_until_done if trigger == "availableNow" else start
    paths["queries"] = [runner(query, name, paths["output"], paths["checkpoint"], trigger=trigger, foreach_batch=append)]
    if quarantine:
        if invalid:
            bad = stream_folder(spark, invalid, INVALID_SCHEMA)
        else:
            real = F.col("record_ts") < F.lit(END_OF_INPUT)
            sides = [validate(log.where(real), record).where(F.col("error").isNotNull())
                     .select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value", "record_ts", "error")
                     for topic, log, record in (("orders", orders_log, ORDER_RECORD), ("customers", tiers_log, TIER_RECORD))]
            bad = sides[0].unionByName(sides[1])
        paths["queries"].append(runner(
            bad.dropDuplicates(["topic", "partition", "offset"]), f"{name}-quarantine",
            paths["quarantine"], paths["quarantine_checkpoint"], trigger=trigger))
    if end_of_input and trigger == "availableNow":
        spark.range(1).coalesce(1).write.parquet(ended)
    return paths


# --- keyed state on streams -----------------------------------------------------------

ANCHOR_OUT = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("t", T.LongType()), T.StructField("window_start", T.LongType()),
    T.StructField("dropped", T.BooleanType())])
ANCHOR_STATE = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("anchors", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("stream_time", T.ArrayType(T.LongType()))])
# Groups of keys sharing one state row.
KEY_GROUPS = 256


def stream_anchored_windows(stream: DataFrame, on: str = "customer_id", time: str = "record_ts",
                            arrival: str = "seq", size: str = "10 seconds",
                            grace: str = "0 seconds", key_groups: int = KEY_GROUPS) -> DataFrame:
    """Anchored windows on a stream: per key, the open windows and stream time are
    state, so the result does not depend on micro-batch boundaries. Copies of a record
    (equal key and arrival number) count once, and a record that comes in a later batch
    than its arrival number suggests is still assigned. Keys are hashed into ``key_groups``
    groups whose state maps each key to its windows, so one Python call serves a group
    per micro-batch."""
    from tidejoin.streaming.joins import dedupe_arrivals
    size_us, grace_us = to_micros(size), to_micros(grace)
    slim = dedupe_arrivals(stream, [on, arrival]).select(F.col(on).alias("key"), F.col(arrival).alias("seq"),
                         micros(time).alias("t"),
                         F.pmod(F.xxhash64(F.col(on)), F.lit(key_groups)).alias("__g"))

    def step(group: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        kept: dict = {}
        if state.exists:
            keys, anchors, times = state.get
            for i, k in enumerate(keys or []):
                kept[k] = (list(anchors[i] or []), times[i])
        pdf = pdf.sort_values(["key", "seq"], kind="stable", na_position="first")
        outs = []
        for key, rows in pdf.groupby("key", sort=False, dropna=False):
            anchors, stream_time = kept.get(key, ([], None))
            start_, dropped, (anchors, stream_time) = assign_anchored(
                rows["t"].to_numpy(dtype="int64"), size_us, grace_us,
                (anchors, stream_time) if anchors else None)
            # Only windows whose grace has not ended can still take events.
            live = [a for a in anchors if a + size_us + grace_us >= stream_time] or anchors[-1:]
            kept[key] = (live, int(stream_time))
            outs.append(pd.DataFrame({"key": rows["key"].to_numpy(), "seq": rows["seq"].to_numpy(),
                                      "t": rows["t"].to_numpy(), "window_start": start_,
                                      "dropped": dropped}))
        if kept:
            names = list(kept)
            state.update((names, [kept[n][0] for n in names], [kept[n][1] for n in names]))
        if outs:
            yield pd.concat(outs, ignore_index=True)

    out = slim.groupBy("__g").applyInPandasWithState(
        step, ANCHOR_OUT, ANCHOR_STATE, "append", GroupStateTimeout.NoTimeout)
    return out.select(F.col("key").alias(on), F.col("seq").alias(arrival),
                      F.timestamp_micros("t").alias(time),
                      F.when(~F.col("dropped"), F.timestamp_micros("window_start"))
                      .alias("window_start"), "dropped")
