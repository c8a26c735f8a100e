"""DataFrame operators: joins, latest-value tables, event time and profiles."""

from tidejoin.operators.joins import latest_by_key, table_join, window_join

__all__ = ["latest_by_key", "table_join", "window_join"]
