"""Broadcasting a join side only when its size is known to be small.

A broadcast copies a whole table to every executor, so a hint is safe only
for a side whose size is bounded. Two kinds of side qualify here:

- a side that is cheap to count on its own (an input rule or file table, or a
  result already checkpointed): bounded_broadcast counts it against a limit and
  hints the broadcast only under it;
- a side with a bound by construction, such as a global aggregate (one row).

Every other side, for example a per-client table aggregated from the numbers
themselves, gets no hint: adaptive execution measures it once its stage has
run and switches to a broadcast hash join only when it is under
spark.sql.adaptive.autoBroadcastJoinThreshold, and otherwise keeps the
sort-merge join, whose skew handling splits a hot client over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a counted side may hold and still be broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`small` with a broadcast hint when it holds at most max_rows rows, else unchanged.

    Counting runs a job over `small`, so pass only a table that is cheap to
    count: an input table or a materialized result. Beyond the bound the
    join is left to the planner.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def one_row_broadcast(one_row: DataFrame) -> DataFrame:
    """Broadcast a global aggregate (no grouping columns), which has exactly one row."""
    return F.broadcast(one_row)
