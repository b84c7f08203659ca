"""How each funding year's totals grew and changed with every half-year's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.times import is_ntz, midnight_like
from grantlens.operators.clean import clean_lines, drop_aggregate_periods, project_key_column
from grantlens.operators.projects import _estimate
from grantlens.sources.extract import apply_null_tokens

AMOUNTS = {"disbursements": "usd_disbursements_defl", "commitments": "usd_commitment_defl"}


def year_total_revisions(lines: DataFrame) -> DataFrame:
    """Projects and amounts per year as they stood on each January 1 and July 1, and the change since the one before.

    Lines are read once. Each project's least, largest and summed amounts are carried from one
    half-year to the next, which is all that its estimate needs; a year's totals are then running sums
    of its projects' changes. A line without ``row_id`` is a project of its own. Null years are a year.
    """
    received = F.col("received_at")
    if not is_ntz(lines, "received_at"):
        received = F.to_utc_timestamp(received, F.current_timezone())
    half = (F.year(received) * 2 + F.floor((F.month(received) - 1) / 6)).cast("int")
    # The first snapshot that has the line is the start of the next half-year.
    lines = lines.withColumn("_at", half + 1)
    last = lines.agg(F.max("_at").alias("_end"))
    known = drop_aggregate_periods(clean_lines(apply_null_tokens(lines)))
    own = F.col("row_id").isNull() | (F.col("row_id") == "")

    key = project_key_column(F.col("row_id"), F.lit(None).cast("long"), F.col("organization_name"), F.col("year"))
    arrived = known.where(~own).groupBy(key.alias("project_key"), "year", "_at").agg(
        *[f(c).alias(f"{name}_{f.__name__}") for name, c in AMOUNTS.items() for f in (F.min, F.max, F.sum)])
    so_far = Window.partitionBy("project_key", "year").orderBy("_at")
    state = arrived.select("project_key", "year", "_at", *[
        _estimate(F.when(F.min(f"{name}_min").over(so_far) < F.max(f"{name}_max").over(so_far), 2).otherwise(1),
                  F.max(f"{name}_max").over(so_far), F.sum(f"{name}_sum").over(so_far)).alias(name) for name in AMOUNTS])
    before = {name: F.lag(name).over(so_far) for name in AMOUNTS}
    changes = state.select("year", "_at", F.when(before["disbursements"].isNull(), 1).otherwise(0).alias("projects"),
                           *[(F.col(name) - F.coalesce(before[name], F.lit(0.0))).alias(name) for name in AMOUNTS])
    single = known.where(own).select("year", "_at", F.lit(1).alias("projects"),
                                     *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in AMOUNTS.items()])
    steps = changes.unionByName(single).groupBy("year", "_at").agg(
        *[F.sum(c).alias(c) for c in ("projects", *AMOUNTS)])

    # From here on there is at most one row per year and snapshot. A year stays once it is there.
    by_year = Window.partitionBy("year").orderBy("_at")
    totals = (steps.select("year", "_at", F.lead("_at").over(by_year).alias("_next"), *[
                  F.sum(c).over(by_year).alias(c) for c in ("projects", *AMOUNTS)])
              .join(F.broadcast(last))
              .withColumn("_on", F.explode(F.sequence("_at", F.coalesce(F.col("_next") - 1, "_end")))))
    year = F.floor(F.col("_on") / 2).cast("int")
    at = F.when(F.col("_on") % 2 == 0, midnight_like(lines, "received_at", year, 1, 1)).otherwise(
        midnight_like(lines, "received_at", year, 7, 1))
    change = F.col("disbursements") - F.lag("disbursements").over(Window.partitionBy("year").orderBy("_on"))
    return totals.select(at.alias("snapshot_at"), "year", F.col("projects").cast("long").alias("projects"),
                         "disbursements", "commitments", F.round(change, 6).alias("disbursements_change"))
