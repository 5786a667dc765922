"""Join hints that follow a table's measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most bytes of values that are sent to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def small_enough(written: DataFrame, row_bytes: str) -> DataFrame:
    """A written table, marked for broadcast if its values take few enough bytes; beyond that
    it is joined by shuffle. ``row_bytes`` is an expression for what a row takes."""
    held = written.agg(F.sum(F.expr(row_bytes))).first()[0] or 0
    return F.broadcast(written) if held <= MAX_BROADCAST_BYTES else written
