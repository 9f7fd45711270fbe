"""Order-dependent helpers that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. These helpers split each
key's ordered rows into *segments* (a coarse column that grows with the order, such as the crawl
date): the window runs per (key, segment), and a second, much smaller window over one summary row
per segment carries values across segment borders. No task ever holds more than one segment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(cols: list[str], ascending: bool) -> list[Column]:
    return [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last() for c in cols]


def with_neighbour(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                   segment: Column, name: str = "prev", forward: bool = False) -> DataFrame:
    """Add struct column ``name`` holding ``values`` of the previous row of the same key.

    With ``forward=True`` the struct holds the next row instead. ``order`` must make rows of a key
    unique and ``segment`` must never decrease along it. The struct is NULL for the first (or
    last) row of a key.
    """
    ascending = not forward
    seg = "_segment"
    payload = F.struct(*[F.col(v) for v in values])
    order_struct = F.struct(*[F.col(c) for c in order])
    d = df.withColumn(seg, segment)
    in_segment = Window.partitionBy(*keys, seg).orderBy(*_ordered(order, ascending))
    d = d.withColumn("_within", F.lag(payload).over(in_segment))
    # One row per (key, segment): the segment's boundary row, then the neighbouring segment's.
    pick = F.max_by if ascending else F.min_by
    edges = d.groupBy(*keys, seg).agg(pick(payload, order_struct).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(*_ordered([seg], ascending))
    carry = edges.withColumn("_carry", F.lag("_edge").over(across)).drop("_edge")
    return (d.join(carry, [*keys, seg], "left")
             .withColumn(name, F.coalesce("_within", "_carry"))
             .drop("_within", "_carry", seg))


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str,
                  segment: Column, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including this row, per key."""
    return running_sum(df, keys, order, F.col(flag).cast("long"), segment, name)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column,
                segment: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this row."""
    return _running(df, keys, order, value, segment, name, F.sum,
                    lambda earlier, local: F.coalesce(earlier, F.lit(0)) + local)


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column,
                segment: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key's rows up to and including this row."""
    return _running(df, keys, order, value, segment, name, F.max, F.greatest)


def _running(df: DataFrame, keys: list[str], order: list[str], value: Column, segment: Column, name: str,
             aggregate: Callable, combined: Callable) -> DataFrame:
    seg = "_segment"
    d = df.withColumn(seg, segment).withColumn("_value", value)
    in_segment = (Window.partitionBy(*keys, seg).orderBy(*_ordered(order, True))
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", aggregate("_value").over(in_segment))
    totals = d.groupBy(*keys, seg).agg(aggregate("_value").alias("_total"))
    before = (Window.partitionBy(*keys).orderBy(seg)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_offset", aggregate("_total").over(before)).drop("_total")
    return (d.join(offsets, [*keys, seg], "left")
             .withColumn(name, combined(F.col("_offset"), F.col("_local")))
             .drop("_local", "_offset", "_value", seg))
