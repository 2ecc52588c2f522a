"""Exact order statistics without gathering a column into one task.

Spark's exact ``median``/``percentile`` aggregates keep every distinct value
of a group in one task's memory, which does not hold for billions of rows.
Here the value at an exact rank is closed in on in distributed passes:

1. ``percentile_approx`` (a mergeable quantile sketch, map-side partials) cuts
   a group's values into a thousand steps.  The steps around each wanted rank
   are its bounds.
2. One aggregate counts the values below, on and between the bounds.  A rank
   that falls on a bound is found.
3. While more than ``SORTED`` values lie between the bounds, they are cut into
   steps in turn; each pass leaves a few thousandths of them.
4. What is left is ranked, each value once with its number of rows, so that a
   value half the rows share is one entry.

No task ever sorts a share of the column, only up to ``SORTED`` values.

Targets are given as ``(label, p, rank)`` where ``rank`` maps the group's
count ``n`` (a Column, or an int) to the wanted 1-based rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.session import cut_lineage

STEPS = 1000
#: Ten times finer than a step, so a rank is never off by one.
SKETCH_ACCURACY = 10 * STEPS
#: Different values that one task may sort.
SORTED = 1_000_000

Target = tuple[str, float, Callable]


def _steps(value: Column) -> Column:
    return F.percentile_approx(value, [i / STEPS for i in range(STEPS + 1)], SKETCH_ACCURACY)


def _bounds(steps: Column, rank: Column, size: Column) -> tuple[Column, Column]:
    """The values a step below and above the one in which ``rank`` of ``size`` values lies."""
    step = F.floor((rank - 1) * STEPS / size).cast("int")
    return F.get(steps, F.greatest(step - 1, F.lit(0))), F.get(steps, F.least(step + 2, F.lit(STEPS)))


def values_at_ranks(values: DataFrame, value: str, targets: Sequence[Target],
                    group_cols: Sequence[str] = (), few_groups: bool = False, sort_up_to: int = SORTED) -> DataFrame:
    """Exact value at each target rank, per group.

    ``few_groups`` says that the number of groups is bounded, like the columns
    of a table; their bounds then go to the rows, not the rows to them.

    Returns ``group_cols..., target, n, value``; groups without non-null
    values give no rows.  Null values are ignored.
    """
    groups = list(group_cols) or ["_all"]
    given = values if group_cols else values.withColumn("_all", F.lit(0))
    vals = given.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    v, lo, hi, k = (F.col(name) for name in ("_v", "lo", "hi", "k"))
    ranked = [*groups, "target", "n", "k"]

    def with_bounds(bounds: DataFrame) -> DataFrame:
        return vals.join(F.broadcast(bounds) if few_groups or not group_cols else bounds, groups)

    stats = vals.groupBy(*groups).agg(F.count("*").alias("n"), _steps(v).alias("steps"))
    wanted = F.array(*[F.struct(F.lit(label).alias("target"), rank(F.col("n")).cast("long").alias("k")) for label, _, rank in targets])
    low, high = _bounds(F.col("steps"), k, F.col("n"))
    bounds = stats.select(*groups, "n", "steps", F.inline(wanted)).select(*ranked, low.alias("lo"), high.alias("hi"))
    while True:
        counted = with_bounds(bounds).groupBy(*ranked, "lo", "hi").agg(
            F.count_if(v < lo).alias("below"), F.count_if(v == lo).alias("at_lo"), F.count_if((v > lo) & (v < hi)).alias("between"))
        inside = F.col("below") + F.col("at_lo")
        on_lo, on_hi = k <= inside, k > inside + F.col("between")
        bounds = cut_lineage(counted.select(
            *ranked, F.when(on_hi, hi).otherwise(lo).alias("lo"), F.when(on_lo, lo).otherwise(hi).alias("hi"),
            F.when(on_hi, inside + F.col("between")).otherwise(F.col("below")).alias("below"), inside.alias("inside"), "between"))
        is_wide = (lo < hi) & (F.col("between") > sort_up_to)
        if bounds.where(is_wide).isEmpty():
            break
        low, high = _bounds(F.col("steps"), k - F.col("inside"), F.col("between"))
        cut = with_bounds(bounds.where(is_wide)).where((v > lo) & (v < hi)).groupBy(*ranked, "inside", "between").agg(_steps(v).alias("steps"))
        bounds = bounds.where(~is_wide).select(*ranked, "lo", "hi").union(cut.select(*ranked, low, high))

    left = with_bounds(bounds).where((v >= lo) & (v <= hi)).groupBy(*ranked, "below", "_v").agg(F.count("*").alias("_rows"))
    last = F.sum("_rows").over(Window.partitionBy(*groups, "target").orderBy("_v")) + F.col("below")
    picked = left.withColumn("_last", last).where((F.col("_last") >= k) & (F.col("_last") - F.col("_rows") < k))
    return picked.select(*group_cols, "target", "n", v.alias("value"))


def lower_middle(n):
    """Rank of the lower middle value: floor((n + 1) / 2)."""
    if isinstance(n, int):
        return (n + 1) // 2
    return F.floor((n + 1) / 2)


def upper_middle(n):
    """Rank of the upper middle value: ceil((n + 1) / 2)."""
    if isinstance(n, int):
        return n // 2 + 1
    return F.ceil((n + 1) / 2)


MEDIAN_TARGETS: list[Target] = [("lower", 0.5, lower_middle), ("upper", 0.5, upper_middle)]


def exact_medians(values: DataFrame, value: str, group_cols: Sequence[str] = (),
                  few_groups: bool = False) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle
    values for an even count.  Returns ``group_cols..., median, values``."""
    groups = list(group_cols)
    picked = values_at_ranks(values, value, MEDIAN_TARGETS, groups, few_groups=few_groups)
    return (picked.groupBy(*groups)
            .agg((F.sum("value") / F.lit(2.0)).alias("median"), F.max("n").alias("values")))


def nearest_rank(p: float):
    """Nearest-rank quantile: rank ceil(p x n), at least 1 (p read exactly as a decimal)."""
    def rank(n):
        if isinstance(n, int):
            return max(1, math.ceil(Decimal(str(p)) * n))
        return F.greatest(F.lit(1), F.ceil(F.lit(p).cast("decimal(12,6)") * n))
    return rank
