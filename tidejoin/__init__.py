"""tidejoin: keyed stream joins on Spark.

Joins a stream of orders to a stream of customer tier changes on the customer id,
in batch replay and in Structured Streaming, with one DataFrame API:

* ``operators``  - window joins, as-of table joins, latest-value tables, event time.
* ``functions``  - the JSON wire format (decode, validate, encode) and record shaping.
* ``sources``    - keyed logs and the tables the jobs read.
* ``streaming``  - streaming forms of the joins and the named, resumable jobs.
* ``plans``      - ready-made queries over the order and tier tables.
"""

from tidejoin.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
