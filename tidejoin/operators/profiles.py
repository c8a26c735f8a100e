"""Profiles of the logs and joins: sketches, hot keys and tier movement.

Each profile is an aggregate planned in two steps (per task, then per key), so a hot
key costs one partial row per task in the shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidejoin.functions.wire import parse_value
from tidejoin.operators.common import as_list
from tidejoin.operators.event_time import with_neighbor

# Python steps of this module run on executors, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grouped_quantiles(df: DataFrame, by: str | Sequence[str] | None, value: str,
                      qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one row per (group, q).

    Uses Spark's mergeable quantile sketch; the rank error is at most ``1/accuracy``
    of the group size.
    """
    by = as_list(by)
    agg = (df.groupBy(*by) if by else df).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("__v"))
    return agg.select(*by, F.posexplode("__v").alias("__i", "value")).select(
        *by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("__i") + 1).alias("q"),
        "value")


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.lit(share) * F.col("__total"))
            .select(key, "n"))


def top_k(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows (ties by key), with rank, count and share."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    top = counts.orderBy(F.col("orders").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("orders").desc(), F.col(key).asc())).cast("int"))
    return (ranked.crossJoin(F.broadcast(total))
            .select("rank", key, "orders",
                    (F.col("orders") / F.col("__total")).alias("share")))


def transitions(changes: DataFrame, on: str = "customer_id", value: str = "tier",
                time: str = "record_ts", order: str = "seq") -> DataFrame:
    """Counts of consecutive (from, to) values per key, with each move's share of all
    moves leaving its ``from`` value. Copies of a change (equal ``order``) count once."""
    moves = (with_neighbor(changes.dropDuplicates([order]).select(on, value, time, order)
                           .withColumn("__one", F.lit(1)),
                           on, [value, "__one"], time=time, order=order, direction="prev")
             .where(F.col("prev___one").isNotNull()))
    counts = (moves.groupBy(F.col(f"prev_{value}").alias("from_tier"),
                            F.col(value).alias("to_tier"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    leaving = Window.partitionBy("from_tier")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


STATIONARY_SCHEMA = "tier STRING, share DOUBLE"


def cesaro_limit(states: list[str], frm: np.ndarray, to: np.ndarray,
                 p: np.ndarray) -> np.ndarray:
    """Long-run average distribution of a Markov chain started uniformly.

    States that the chain leaves for good are taken out one by one, and their start goes to
    where they lead. Each closed class then holds its share of the start, spread by the
    class's own balance. Nothing is ever subtracted (the elimination of Grassmann, Taksar
    and Heyman), so chains that hardly ever move are as exact as others.
    """
    n = len(states)
    P = np.zeros((n, n))
    P[frm, to] = p
    np.fill_diagonal(P, 0.0)  # staying does not change where a chain leads, only how long it stays
    reach = (P > 0) | np.eye(n, dtype=bool)
    for k in range(n):
        reach |= reach[:, [k]] & reach[[k]]
    lasting = (reach <= reach.T).all(axis=1)
    start, moves = np.full(n, 1.0 / n), P.copy()
    for k in np.flatnonzero(~lasting):
        onward = moves[k] / moves[k].sum()
        start += start[k] * onward
        start[k] = 0.0
        moves += moves[:, [k]] * onward
        moves[:, k] = moves[k] = 0.0
        np.fill_diagonal(moves, 0.0)
    share = np.zeros(n)
    for first in np.flatnonzero(lasting):
        own = np.flatnonzero(reach[first])
        if own[0] != first:
            continue
        Q, weight = P[np.ix_(own, own)], np.ones(len(own))
        for k in range(len(own) - 1, 0, -1):
            Q[:k, k] /= Q[k, :k].sum()
            Q[:k, :k] += Q[:k, [k]] * Q[[k], :k]
        for k in range(1, len(own)):
            weight[k] = weight[:k] @ Q[:k, k]
        share[own] = start[own].sum() * weight / weight.sum()
    return share


def stationary_mix(matrix: DataFrame) -> DataFrame:
    """Long-run share per state of the transition table (``from_tier``, ``to_tier``,
    ``share``); a state with no outgoing move stays where it is.

    The transition table is an aggregate with one row per observed move between two
    tier texts, so the linear algebra runs as one pandas step over that table.
    """
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        states = sorted(set(pdf["from_tier"]).union(pdf["to_tier"]))
        index = {s: i for i, s in enumerate(states)}
        frm = pdf["from_tier"].map(index).to_numpy()
        to = pdf["to_tier"].map(index).to_numpy()
        share = cesaro_limit(states, frm, to, pdf["share"].to_numpy(dtype=float))
        return pd.DataFrame({"tier": states, "share": share})

    return (matrix.select(F.lit(0).alias("__g"), "from_tier", "to_tier", "share")
            .groupBy("__g").applyInPandas(
                lambda pdf: solve(pdf), STATIONARY_SCHEMA))


def property_profile(log: DataFrame, value: str = "value") -> DataFrame:
    """Records per set of top-level JSON property names (sorted, case kept); values
    that are not one JSON object form one group with a null set."""
    v = parse_value(F.col(value))
    keys = F.map_keys(v.try_cast("map<string,variant>"))
    props = F.array_sort(F.array_distinct(keys))
    return (log.select(props.alias("properties"))
            .groupBy("properties").agg(F.count(F.lit(1)).alias("records")))


def partition_summary(log: DataFrame, topic: str, partition: str = "partition",
                      offset: str = "offset", time: str = "record_ts") -> DataFrame:
    """Per partition: record count, offset and time range, and the number of records
    stamped earlier than some record before them in offset order.

    A record is out of order when its time is below the running maximum of earlier
    offsets, computed as a prefix maximum within offset chunks of each partition.
    """
    from tidejoin.operators.event_time import with_stream_time
    recs = log.dropDuplicates([partition, offset])
    tagged = with_stream_time(recs, time=time, arrival=offset, by=partition)
    return (tagged.withColumn("__late", F.col(time) < F.col("stream_time"))
            .groupBy(partition)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(offset).alias("min_offset"), F.max(offset).alias("max_offset"),
                 F.min(time).alias("min_record_ts"), F.max(time).alias("max_record_ts"),
                 F.sum(F.col("__late").cast("bigint")).alias("out_of_order"))
            .select(F.lit(topic).alias("topic"), F.col(partition).cast("int").alias("partition"),
                    "records", "min_offset", "max_offset", "min_record_ts", "max_record_ts",
                    "out_of_order"))
