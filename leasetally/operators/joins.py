"""Broadcasting a dimension only after its size is checked.

Three dimensions meet every sheet row: the kept exports (one row per client and kind), the
routing rules of shared feeds and the regional clients. If any of them were joined by a
shuffle on ``client_key``, all rows of one large client would meet in one task, and the
counts after it would inherit that partitioning. They grow with the number of files and
clients, never with rows, so they are broadcast; but nothing bounds them by construction,
so the row count is checked first. Above the bound the join is left to the planner (a
shuffle join, with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows that are safe to ship to every executor (a few tens of MB at most).
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows of the dimension.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
