"""Ordered series inside groups, without putting a whole group in one task.

``lead()`` over ``Window.partitionBy(group).orderBy(order)`` sends every row
of a group to one task; a game (or team) holding a large share of all rows
would then be processed by a single core.  :func:`next_in_order` gives the
same result while splitting each group into blocks of ``block`` consecutive
order values:

1. inside each (group, block) the next row comes from a window - a block
   holds at most ``block`` rows when order values are unique in the group;
2. the last row of a block takes the first row of the group's next
   non-empty block, found from one summary row per (group, block).

Only the summary rows (one per block) are ordered per group, so the work a
single task receives is bounded by the block size, not by the group size.
:func:`next_non_null` (the next non-null value at or after a row) and
:func:`running_total` (a prefix sum) are split the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def _orders(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _block_column(order: list[str], block: int) -> Column:
    return F.floor(F.col(order[0]) / F.lit(block))


def next_in_order(df: DataFrame, group: Sequence[str], order: str | Sequence[str],
                  values: Sequence[str], block: int = DEFAULT_BLOCK,
                  prefix: str = "next_") -> DataFrame:
    """Adds ``<prefix><value>`` columns holding each value of the next row in
    ``order`` within the same group (null for a group's last row).

    ``order`` is one column or several compared in turn; the first must be an
    integer (blocks are ``block`` consecutive values of it) and the whole
    order must be unique within a group.
    """
    group, order = list(group), _orders(order)
    t = df.withColumn("_block", _block_column(order, block))
    inner = Window.partitionBy(*group, "_block").orderBy(*order)
    for v in values:
        t = t.withColumn(f"{prefix}{v}", F.lead(v).over(inner))
    t = t.withColumn("_last_in_block", F.lead(F.lit(1)).over(inner).isNull())
    firsts = t.groupBy(*group, "_block").agg(
        F.min(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(v).alias(v) for v in values])).alias("_first"))
    succ = firsts.select(
        *group, "_block",
        F.lead("_first").over(Window.partitionBy(*group).orderBy("_block")).alias("_succ"))
    j = t.join(succ, [*group, "_block"], "left")
    filled = {f"{prefix}{v}": F.when(F.col("_last_in_block"), F.col(f"_succ.{v}"))
              .otherwise(F.col(f"{prefix}{v}")) for v in values}
    return j.withColumns(filled).drop("_block", "_last_in_block", "_succ")


def next_non_null(df: DataFrame, group: Sequence[str], order: str | Sequence[str],
                  value: str, alias: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``alias``: the first non-null ``value`` at or after each row in
    ``order`` within its group (null when none follows).

    Same blocking as :func:`next_in_order`: a window inside each block, and
    for rows with nothing left in their block, the first non-null value of
    the group's later blocks, taken from one summary row per block.
    """
    group, order = list(group), _orders(order)
    base = df.withColumn("_block", _block_column(order, block))
    inner = (Window.partitionBy(*group, "_block").orderBy(*order)
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    t = base.withColumn(alias, F.first(value, ignorenulls=True).over(inner))
    firsts = base.groupBy(*group, "_block").agg(
        F.min(F.when(F.col(value).isNotNull(),
                     F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                              F.col(value).alias("v")))).alias("_first"))
    later = firsts.select(
        *group, "_block",
        F.first("_first", ignorenulls=True).over(
            Window.partitionBy(*group).orderBy("_block")
            .rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    j = t.join(later, [*group, "_block"], "left")
    return j.withColumn(alias, F.coalesce(F.col(alias), F.col("_later.v"))).drop("_block", "_later")


def running_total(df: DataFrame, group: Sequence[str], order: str | Sequence[str],
                  value: str, alias: str, block_by: Column,
                  include_current: bool = True) -> DataFrame:
    """Adds ``alias``: the sum of ``value`` over the group's rows up to each
    row in ``order`` (the row itself included or not); 0 when none precede.

    ``block_by`` splits a group into consecutive blocks and must never
    decrease along ``order`` (for example the year of a date that leads the
    order).  Sums run inside each block; each block then adds the total of
    the group's earlier blocks, from one summary row per block.
    """
    group, order = list(group), _orders(order)
    end = Window.currentRow if include_current else -1
    base = df.withColumn("_block", block_by)
    inner = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    t = base.withColumn(alias, F.coalesce(F.sum(value).over(inner), F.lit(0.0)))
    totals = base.groupBy(*group, "_block").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *group, "_block",
        F.coalesce(F.sum("_total").over(
            Window.partitionBy(*group).orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_offset"))
    j = t.join(offsets, [*group, "_block"], "left")
    return j.withColumn(alias, F.col(alias) + F.col("_offset")).drop("_block", "_offset")
