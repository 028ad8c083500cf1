"""Segments of customers with alike balances and activity.

Customers are grouped around ``k`` centres by k-means. Balances are compared on a
logarithmic scale, so one very rich account doesn't get a segment of its own.
Features are rounded and summed exactly, and the first centres follow from their
spread, so the same table always gives the same segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import canonical_type
from ledgerlens.operators.balances import current_balances, dense_months
from ledgerlens.operators.ledger import distinct_rows
from ledgerlens.session import cut_lineage

FEATURES = ("mean_balance", "balance_range", "transactions_per_month", "active_month_share", "deposit_share")
#: How much each feature counts; what a customer stores comes first.
WEIGHTS = (2.0, 1.0, 1.0, 0.5, 0.5)
MAX_PASSES = 30


def customer_behaviour(txns: DataFrame) -> DataFrame:
    """One row per customer: mean and range of its month-end balances, and how it uses the account."""
    months = dense_months(txns).groupBy("customer_id").agg(
        F.avg("closing_balance").alias("mean_balance"),
        (F.max("closing_balance") - F.min("closing_balance")).cast("double").alias("balance_range"),
        F.avg(F.col("active").cast("int")).alias("active_month_share"), F.count("*").alias("months"))
    deposit = F.coalesce(canonical_type() == "deposit", F.lit(False))
    rows = distinct_rows(txns).groupBy("customer_id").agg(F.count("*").alias("n"), F.avg(deposit.cast("int")).alias("deposit_share"))
    return months.join(rows, "customer_id").withColumn("transactions_per_month", F.col("n") / F.col("months")).select("customer_id", *FEATURES)


def _standardised(customers: DataFrame) -> DataFrame:
    """Add ``point``: the features on a common scale, weighted and rounded."""
    def magnitude(name: str) -> Column:
        return F.log1p(F.abs(name))

    usual = customers.agg(*[F.greatest(F.round(F.expm1(F.avg(magnitude(f)))), F.lit(1.0)).alias(f) for f in FEATURES[:2]]).first()
    scaled = [F.asinh(F.col(f) / usual[f]) for f in FEATURES[:2]] + [F.log1p(FEATURES[2]), *map(F.col, FEATURES[3:])]
    spread = customers.agg(*[f(x).alias(f"{name}_{i}") for i, x in enumerate(scaled) for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    return customers.withColumn("point", F.array(*[
        F.round((x - round(spread[f"mean_{i}"], 6)) / max(round(spread[f"spread_{i}"], 6), 1e-6) * w, 6).cast("decimal(18,6)")
        for i, (x, w) in enumerate(zip(scaled, WEIGHTS, strict=True))]))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance, number) of the centre nearest to ``point``."""
    def distance(centre: list[float]) -> Column:
        return F.sqrt(sum(((F.get("point", F.lit(i)).cast("double") - c) ** 2 for i, c in enumerate(centre)), F.lit(0.0)))

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(n).alias("number")) for n, c in enumerate(centres)]))


def customer_balance_segments(txns: DataFrame, k: int = 4) -> DataFrame:
    """Every customer's behaviour, its ``segment`` and ``distance_to_centre``.

    Segments are numbered from 1 by rising mean balance; there are fewer than
    ``k`` if the customers don't differ enough.
    """
    customers = customer_behaviour(txns)
    if customers.isEmpty():
        return customers.select("customer_id", F.lit(0).alias("segment"), *FEATURES, F.lit(0.0).alias("distance_to_centre"))
    points = cut_lineage(_standardised(cut_lineage(customers)))
    # The first centres lie along the balances, evenly within two standard deviations.
    centres = [[WEIGHTS[0] * (4 * (i + 0.5) / k - 2)] + [0.0] * (len(FEATURES) - 1) for i in range(k)]
    for _ in range(MAX_PASSES):
        means = points.groupBy(_nearest(centres)["number"].alias("number")).agg(
            *[F.avg(F.get("point", F.lit(i))).cast("double").alias(f"f{i}") for i in range(len(FEATURES))]).collect()
        moved = sorted(list(row)[1:] for row in means)
        if moved == centres:
            break
        centres = moved
    near = points.withColumn("near", _nearest(centres))
    rising = near.groupBy("near.number").agg(F.avg(F.col("mean_balance").cast("decimal(30,6)")).alias("mean")).orderBy("mean", "number").collect()
    numbers = F.create_map(*[F.lit(x) for place, row in enumerate(rising, 1) for x in (row["number"], place)])
    return near.select("customer_id", numbers[F.col("near.number")].alias("segment"), *FEATURES, F.col("near.distance").alias("distance_to_centre"))


def segment_profile(segments: DataFrame, txns: DataFrame) -> DataFrame:
    """Size, mean behaviour and storage of each segment."""
    data = current_balances(txns).select("customer_id", "data_allocated")
    return segments.join(data, "customer_id", "left").groupBy("segment").agg(
        F.count("*").alias("number_of_customers"),
        *[F.avg(f).alias(f"avg_{f}") for f in (*FEATURES, "distance_to_centre")], F.sum("data_allocated").alias("data_allocated"))
