"""Join helpers: broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast to every task; a side
# of a few short columns at this bound stays well below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast when an upper bound on its rows is within `limit`.

    Beyond the limit the side is returned unmarked, and the planner joins it with a
    shuffle (sort-merge) join instead, which adaptive execution can still split when
    keys are skewed.
    """
    return F.broadcast(df) if row_bound <= limit else df
