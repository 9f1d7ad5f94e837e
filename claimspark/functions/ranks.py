"""Percentile groups with ties sharing one group.

A value's group is ``floor(r * k / (n + 1))``, where ``r`` is the mean 1-based
rank of its ties and ``n`` the number of non-missing values in the partition.
Unlike ``ntile``, equal values always land in the same group, and a missing
value stays missing. The arithmetic is done on integers (``2r`` is whole), so
no rounding can move a value across a group boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def percentile_group(value: Column | str, by: Sequence[str], groups: int = 100, descending: bool = False) -> Column:
    """Group number 0..groups-1 of ``value`` within the partition ``by``."""
    v = F.col(value) if isinstance(value, str) else value
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    ordered = Window.partitionBy(*by).orderBy(order)
    whole = Window.partitionBy(*by)
    # Rows equal to this one: a range frame of width zero on the same ordering,
    # so ranks, ties and counts share one shuffle on ``by``.
    ties = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    twice_mean_rank = 2 * F.rank().over(ordered) + F.count(F.lit(1)).over(ties) - 1
    n = F.count(v).over(whole)
    group = F.floor((twice_mean_rank * groups) / (2 * (n + 1)))
    return F.when(v.isNotNull(), group.cast("int"))
