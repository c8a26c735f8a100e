"""Running several customer-orders jobs side by side, and telling why one of them stopped.

Each job is a streaming query of its own, with its own folder. One that fails leaves the
others running and keeps what it had written. Its handle traces the failure to the first invalid
record of the log partition that broke it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidejoin.functions.wire import ORDER_RECORD, TIER_RECORD, validate
from tidejoin.sources.logs import read_log
from tidejoin.streaming.jobs import run_job

RECORDS = {"orders": ORDER_RECORD, "customers": TIER_RECORD}


@dataclass
class Failure:
    """Why a job ended. An invalid record has its source, position and reason."""
    error: str
    source: str | None = None
    partition: int | None = None
    offset: int | None = None


@dataclass
class Job:
    """A running job: watch it, wait for it, stop it."""
    name: str
    output: str
    sources: dict[str, str]
    queries: list[StreamingQuery]
    fmt: str = "parquet"

    @property
    def state(self) -> str:
        """``RUNNING``, ``STOPPED`` (by its caller) or ``FAILED``."""
        if any(q.exception() is not None for q in self.queries):
            return "FAILED"
        return "RUNNING" if any(q.isActive for q in self.queries) else "STOPPED"

    def catch_up(self) -> bool:
        """Wait until the job has read all input there is; False if it failed instead."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        except StreamingQueryException:
            return False
        return self.state != "FAILED"

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def failure(self, spark: SparkSession) -> Failure | None:
        """What ended the job; None unless it failed.

        Tasks meet invalid records in no fixed order, so the partition named by the failure is read again
        up to its first one.
        """
        error = next((str(q.exception()) for q in self.queries if q.exception() is not None), None)
        if error is None:
            return None
        place = re.search(r"invalid record in (\w+) at partition (-?\d+) offset", error)
        if place is None:
            return Failure(error)
        source, partition = place[1], int(place[2])
        log = read_log(spark, self.sources[source], fmt=self.fmt).where(F.col("partition") == partition)
        first = (validate(log, RECORDS[source]).where(F.col("error").isNotNull())
                 .agg(F.min(F.struct("offset", "error")).alias("at")).first()["at"])
        return Failure(first["error"], source, partition, first["offset"])


def start_jobs(spark: SparkSession, kinds: Iterable[str], orders_source: str, tiers_source: str, root: str,
               on_error: str = "fail", fmt: str = "parquet") -> list[Job]:
    """Start one continuously running job for each kind over the same logs, each under its usual name."""
    jobs = []
    for kind in kinds:
        paths = run_job(spark, kind, orders_source, tiers_source, root, trigger="interval", on_error=on_error, fmt=fmt)
        jobs.append(Job(f"customer-orders-{kind}", paths["output"],
                        {"orders": orders_source, "customers": tiers_source}, paths["queries"], fmt))
    return jobs
