"""Row filters shared by the scan jobs.

Optional filters follow one rule: ``None`` means "not given"; any other value,
including 0 and the empty string, is compared exactly (case and spaces count).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_range(df: DataFrame, year: int, season_type: str, week_start: int = 1,
               week_end: int | None = 15, season_col: str = "season") -> DataFrame:
    """One season and season type, weeks in ``[week_start, week_end)``.

    ``week_end=None`` selects ``week_start`` alone; an empty range selects
    nothing.  Written as plain comparisons so Parquet pushdown and partition
    pruning apply.
    """
    end = week_start + 1 if week_end is None else week_end
    return df.where(
        (F.col(season_col) == F.lit(year))
        & (F.col("season_type") == F.lit(season_type))
        & (F.col("week") >= F.lit(week_start))
        & (F.col("week") < F.lit(end))
    )


def match(df: DataFrame, **equals) -> DataFrame:
    """AND of ``column == value`` for every keyword whose value is not None."""
    conds = [F.col(name) == F.lit(value) for name, value in equals.items() if value is not None]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def either(columns: list[str], value) -> Column | None:
    """``value`` equals any of ``columns``; None when the filter is not given."""
    if value is None:
        return None
    return reduce(lambda a, b: a | b, [F.col(c) == F.lit(value) for c in columns])


def where_all(df: DataFrame, *conds: Column | None) -> DataFrame:
    """Apply every given condition (None entries are skipped)."""
    given = [c for c in conds if c is not None]
    return df.where(reduce(lambda a, b: a & b, given)) if given else df
