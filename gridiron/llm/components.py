"""Connected components of a link table.

Union-find for links that fit no single machine: every round points each node
at the smallest neighbour it knows (alternating over its larger and its
smaller neighbours), which is union by minimum with path halving done for all
nodes at once.  The rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage


def _ordered(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Both endpoints' larger neighbours, and then their smaller ones, are
    linked to the smallest neighbour."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    larger = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    larger = _ordered(larger)
    low = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(low, "a")
    return _ordered(smaller.select("b", "low").toDF("a", "b").union(low.toDF("a", "b")))


def components(links: DataFrame, name: str = "components") -> Stage:
    """Rows ``(a, b)``: each linked node but the smallest of its component, and
    that smallest node.  ``links`` has two integer columns, ``a`` and ``b``, in
    any order, with repeats and self-links allowed; nulls are ignored."""
    found = Stage(_ordered(links.dropna()), name)
    while not _all_stars(found.df):
        nearer = Stage(_to_smallest(found.df), name)
        found.drop()
        found = nearer
    return found


def _all_stars(links: DataFrame) -> bool:
    """Each node has one smaller neighbour, and that one has none."""
    ends = (links.groupBy("a").agg(F.count("*").alias("n"), F.lit(0).alias("inner"))
            .union(links.select("b", F.lit(0), F.lit(1)).distinct()))
    bad = ends.groupBy("a").agg(F.sum("n").alias("n"), F.max("inner").alias("inner"))
    return bad.where("n > 1 or (n > 0 and inner > 0)").isEmpty()


def linked_groups(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The group's first member for each of ``n`` members, by links.

    ``near(i, others)`` tells which of ``others`` are linked with ``i``.  A
    member already reached isn't compared again, so a group of copies takes
    about ``n`` comparisons, not all pairs.
    """
    root = np.arange(n)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            hit = near(queue.pop(), left)
            reached, left = left[hit], left[~hit]
            root[reached] = first
            queue.extend(reached.tolist())
    return root
