"""Balance trends, storage projections and a learned demand forecast.

Month index: 0 is the ledger's earliest month, 1 the next, and so on.

``closing_balance_trend`` and ``projected_allocation_next_month`` are exact
least-squares fits: integer sums per customer (one partial aggregate each)
and a single rounding at the final division.
``forecast_storage_demand`` learns how growth fades from a table with one row per
region and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start
from ledgerlens.operators import balances as B
from ledgerlens.operators.allocation import node_at_month_end
from ledgerlens.operators.nodes import current_node_assignment
from ledgerlens.session import cut_lineage


def _indexed_points(txns: DataFrame, horizon=None) -> DataFrame:
    """Dense month-end balances with their month index ``x``."""
    dense = B.dense_months(txns, horizon)
    return dense.withColumn("x", F.months_between(month_start("end_of_month"),
                                                  month_start("ledger_first_day")).cast("int")).drop(
        "ledger_first_day")


def _line_sums(pts: DataFrame) -> DataFrame:
    """Exact least-squares sums per customer: n, Sx, Sy, Sxy, Sxx (decimals)."""
    d = "decimal(38,0)"
    x = F.col("x").cast(d)
    y = F.col("closing_balance").cast(d)
    return (pts.groupBy("customer_id")
            .agg(F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                 F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
                 F.max_by("closing_balance", "x").alias("last_balance"), F.max("x").alias("last_x")))


def _exact_ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den from exact integers, with one rounding at the final division."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _fit_columns():
    n = F.col("n").cast("decimal(38,0)")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = _exact_ratio(n * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    intercept = _exact_ratio(F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy"), den)
    return n, den, slope, intercept


def closing_balance_trend(txns: DataFrame, horizon=None) -> DataFrame:
    """Least-squares line of each customer's month-end balance over the month index.

    Computed from exact integer sums, so the result is the correctly rounded
    value of the exact least-squares slope and intercept.
    """
    sums = _line_sums(_indexed_points(txns, horizon))
    _, _, slope, intercept = _fit_columns()
    return sums.where(F.col("n") >= 2).select(
        "customer_id", slope.alias("slope"), intercept.alias("intercept"),
        F.col("n").alias("number_of_months"))


def projected_allocation_next_month(txns: DataFrame, nodes: DataFrame, horizon=None) -> DataFrame:
    """Projected floored balance one month after the horizon, summed per current region."""
    sums = _line_sums(_indexed_points(txns, horizon))
    n, den, _, _ = _fit_columns()
    x_next = (F.col("last_x") + 1).cast("decimal(38,0)")
    at_next = _exact_ratio(F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")
                           + x_next * (n * F.col("sxy") - F.col("sx") * F.col("sy")), den)
    projection = F.when(F.col("n") >= 2, at_next).otherwise(F.col("last_balance").cast("double"))
    per = sums.select("customer_id", F.greatest(projection, F.lit(0.0)).alias("projected"))
    region = current_node_assignment(nodes).select("customer_id", "region_id")
    return (per.join(region, "customer_id", "left")
            .groupBy("region_id")
            .agg(F.count("*").alias("number_of_customers"),
                 # Summed as exact decimals, so the total does not depend on row order.
                 F.sum(F.col("projected").cast("decimal(38,18)")).cast("double")
                 .alias("projected_data_allocated")))


def region_month_demand(txns: DataFrame, nodes: DataFrame, horizon=None) -> DataFrame:
    """Floored month-end balances summed per (region at month end, month index)."""
    pts = _indexed_points(txns, horizon)
    placed = node_at_month_end(pts, nodes)
    return (placed.groupBy("region_id", "x", "end_of_month")
            .agg(F.sum(floor_zero("closing_balance")).cast("double").alias("demand")))


def _growth_path(history: DataFrame) -> DataFrame:
    """Each region's ``last_level`` and ``last_growth`` on a logarithmic scale, and the share of ``growth_kept``.

    The share is the median, over all regions and months, of one month's growth to
    that of the month before, held between 0 and 1: a median, as a single large
    account that changes its region would decide a mean.
    """
    by_month = Window.partitionBy("region_id").orderBy("x")
    level = F.log1p("demand")
    steps = (history.withColumn("growth", level - F.lag(level).over(by_month))
             .withColumn("ratio", F.try_divide("growth", F.lag("growth").over(by_month))))
    kept = steps.agg(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.median("ratio"), F.lit(0.0)))).alias("growth_kept"))
    last = steps.groupBy("region_id").agg(
        F.max_by(level, "x").alias("last_level"), F.coalesce(F.max_by("growth", "x"), F.lit(0.0)).alias("last_growth"),
        F.count("*").alias("trained_months"))
    return last.crossJoin(F.broadcast(kept))


def _predicted(step: Column) -> Column:
    """Demand ``step`` months ahead, when each month keeps a share of the growth before it."""
    growth = F.aggregate(F.sequence(F.lit(1), step), F.lit(0.0), lambda acc, i: acc + F.pow("growth_kept", i))
    return F.expm1(F.col("last_level") + F.col("last_growth") * growth)


def forecast_storage_demand(txns: DataFrame, nodes: DataFrame, months_ahead: int = 3,
                            horizon=None) -> DataFrame:
    """Learned forecast of storage demand per region for the months after the horizon.

    Growth goes on from each region's last month and fades by a share learned from
    all regions. ``holdout_abs_error`` is the error on each region's last month of the
    same model learned without it, ``repeated_abs_error`` that of repeating the
    month before.
    """
    # One row per region and month, used by several fits.
    demand = cut_lineage(region_month_demand(txns, nodes, horizon))
    last = demand.agg(F.max("x").alias("last_x"), F.max("end_of_month").alias("last_month"))
    dated = demand.crossJoin(F.broadcast(last))
    held = dated.where("x = last_x").select(F.col("region_id").alias("held_region"), F.col("demand").alias("actual"))
    errors = (_growth_path(dated.where("x < last_x")).join(held, F.col("region_id").eqNullSafe(F.col("held_region")))
              .select("held_region", F.abs(_predicted(F.lit(1)) - F.col("actual")).alias("holdout_abs_error"),
                      F.abs(F.expm1("last_level") - F.col("actual")).alias("repeated_abs_error")))
    future = _growth_path(demand).crossJoin(F.broadcast(last)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
    return (future.join(errors, F.col("region_id").eqNullSafe(F.col("held_region")), "left")
            .select("region_id", F.last_day(F.add_months("last_month", F.col("step"))).alias("forecast_month"),
                    _predicted(F.col("step")).alias("predicted_data_allocated"), "trained_months",
                    "holdout_abs_error", "repeated_abs_error"))
