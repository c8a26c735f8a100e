"""Counts and sums of the events around points in time, without pairing the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidejoin.operators.common import micros, to_micros


def totals_around(points: DataFrame, events: DataFrame, on: str, amount: str, span: str | int | float,
                  time: str = "record_ts", point_id: str = "seq", bucket: str | int | float = "1 hour") -> DataFrame:
    """Per point, how many events of its key lie in the ``span`` before and after it, and their summed ``amount``.

    Before is ``[t - span, t)``, after is ``[t, t + span)``. Returns ``point_id``, ``n_before``, ``sum_before``,
    ``n_after`` and ``sum_after``; a side without events has zeros, and so has a point without a key.

    A side is the end of one time bucket, some whole buckets, and the beginning of another. Both ends come from
    running totals within a bucket and the whole buckets from a table of bucket totals. So an event is read once,
    however many points it lies near, a busy key spreads over many tasks, and nothing is subtracted.
    """
    width, reach = to_micros(bucket), to_micros(span)
    if reach % width:
        raise ValueError("the span must be a whole number of buckets")
    steps = reach // width
    events = events.where(F.col(on).isNotNull()).select(
        F.col(on).alias("key"), micros(time).alias("at"), F.lit(1).alias("event"), F.col(amount).alias("amount"))
    points = points.select(F.col(on).alias("key"), F.col(point_id).alias("id"), micros(time).alias("t"))
    bucket_at = lambda at: F.floor(F.col(at) / F.lit(width)).alias("bucket")

    marks = points.select("key", "id", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("mark"), "t").select(
        "key", "id", "mark", (F.col("t") + F.col("mark") * F.lit(reach)).alias("at"), F.lit(0).alias("event"))
    rows = marks.unionByName(events, allowMissingColumns=True).select("*", bucket_at("at"))
    in_bucket = Window.partitionBy("key", "bucket").rowsBetween(Window.unboundedPreceding, 0)
    earlier = in_bucket.orderBy("at", "event")  # a point comes before the events of its instant
    later = in_bucket.orderBy(F.desc("at"), F.desc("event"))
    ends = rows.select("id", "mark", *[
        total.over(side).alias(f"{name}_{way}") for way, side in (("below", earlier), ("from", later))
        for name, total in (("n", F.sum("event")), ("sum", F.sum("amount")))]).where(F.col("mark").isNotNull())

    totals = events.groupBy("key", bucket_at("at")).agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
    wanted = points.select("key", bucket_at("t")).distinct().withColumn("wanted", F.lit(True))
    buckets = Window.partitionBy("key").orderBy("bucket")
    whole = totals.unionByName(wanted, allowMissingColumns=True).select("key", "bucket", "wanted", *[
        F.sum(name).over(buckets.rangeBetween(*frame)).alias(f"{name}_{way}")
        for way, frame in (("before", (1 - steps, -1)), ("after", (1, steps - 1))) if steps > 1
        for name in ("n", "sum")]).where("wanted").drop("wanted")

    def at_mark(name: str, before: bool) -> Column:
        outer, inner = ("from", "below") if before else ("below", "from")
        return F.sum(F.when(F.col("mark") == (-1 if before else 1), F.col(f"{name}_{outer}"))
                     .when(F.col("mark") == 0, F.col(f"{name}_{inner}")))

    sides = [(name, way) for way in ("before", "after") for name in ("n", "sum")]
    near = ends.groupBy("id").agg(*[at_mark(name, way == "before").alias(f"near_{name}_{way}") for name, way in sides])
    zero = F.lit(0)
    return (points.select("id", "key", bucket_at("t")).join(near, "id").join(whole, ["key", "bucket"], "left")
            .select(F.col("id").alias(point_id), *[
                (F.coalesce(f"near_{name}_{way}", zero) + (F.coalesce(f"{name}_{way}", zero) if steps > 1 else zero))
                .alias(f"{name}_{way}") for name, way in sides]))
