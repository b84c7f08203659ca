"""Parts of near-equal size along a numeric column, for work that needs its order but no global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_bounds(rows: DataFrame, column: str | Column, parts: int) -> list[int]:
    """At most ``parts - 1`` ascending values of a whole-number column that split ``rows`` into like parts.

    The bounds are approximate quantiles, so far-out values don't stretch the parts. A value that
    many rows share is one bound: its rows stay together. Nulls count for nothing.
    """
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(F.percentile_approx(column, shares, max(10_000, 20 * parts)).alias("at")).first()["at"] if shares else []
    return sorted(set(found or []))


def part_number(value: Column, bounds: list[int]) -> Column:
    """How many of ``bounds`` are at most ``value`` (0 for null), found by halving."""
    if not bounds:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda low, step:
                       F.when(F.get(known, low + step - 1) <= value, low + step).otherwise(low))
