"""Storage-node assignment history: tenure, stays, occupancy and checks.

``customer_nodes`` is a validity-interval history. Both ends of an interval
are inclusive. An end of NULL or 9999-12-31 means the assignment is still
open. Node numbers recur in every region. Repeated rows count once unless a
function says otherwise.

A customer's intervals cover its own days without overlapping (overlaps are
flagged as dirty by ``node_interval_checks``), so a per-customer window over
its history is bounded by the calendar, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import OPEN_END_MARKER, is_open_end, round_half_up, trunc_div
from ledgerlens.functions.percentiles import rank_share_percentiles
from ledgerlens.session import dealt_by

NODE_COLUMNS = ["customer_id", "region_id", "node_id", "start_date", "end_date"]


def normalize_node_intervals(nodes: DataFrame) -> DataFrame:
    """Every row kept; an end of 9999-12-31 becomes NULL."""
    return nodes.select(
        "customer_id", "region_id", "node_id", "start_date",
        F.when(F.col("end_date") == F.lit(OPEN_END_MARKER), F.lit(None).cast("date"))
        .otherwise(F.col("end_date")).alias("end_date"))


def distinct_intervals(nodes: DataFrame) -> DataFrame:
    return nodes.select(*NODE_COLUMNS).dropDuplicates()


def with_region_names(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Label node rows with their region_name; unknown region ids get NULL.

    ``regions`` is a fixed-size dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    return nodes.join(regions.select("region_id", "region_name"), "region_id", "left")


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Number of distinct node numbers anywhere in the history (numbers recur across regions)."""
    return nodes.agg(F.count_distinct("node_id").alias("number_of_nodes"))


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct node numbers per region name; unknown region ids form one NULL group."""
    return (with_region_names(nodes.select("region_id", "node_id"), regions)
            .groupBy("region_name").agg(F.count_distinct("node_id").alias("number_of_nodes")))


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers ever assigned per region name; unknown region ids form one NULL group."""
    return (with_region_names(nodes.select("region_id", "customer_id"), regions)
            .groupBy("region_name").agg(F.count_distinct("customer_id").alias("number_of_customers")))


def multi_region_customers(nodes: DataFrame) -> DataFrame:
    """Data check: customers whose assignments span more than one region id."""
    return (nodes.groupBy("customer_id")
            .agg(F.count_distinct("region_id").alias("number_of_regions"))
            .where(F.col("number_of_regions") > 1))


def closed_interval_days(nodes: DataFrame) -> DataFrame:
    """Distinct closed intervals with their inclusive length ``days``."""
    return (distinct_intervals(nodes).where(~is_open_end("end_date"))
            .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("long")))


def node_tenure(nodes: DataFrame) -> DataFrame:
    """Total closed-interval days per region, customer and node."""
    return (closed_interval_days(nodes)
            .groupBy("region_id", "customer_id", "node_id")
            .agg(F.sum("days").alias("number_of_days")))


def average_node_tenure(nodes: DataFrame) -> DataFrame:
    """Mean over (customer, node) of total closed days, regions merged, rounded half away from 0."""
    per = (closed_interval_days(nodes).groupBy("customer_id", "node_id")
           .agg(F.sum("days").alias("days")))
    return per.agg(round_half_up(F.sum("days"), F.count("days"), 0).cast("long")
                   .alias("avg_number_of_days_in_node"))


def tenure_percentiles_by_region(nodes: DataFrame, regions: DataFrame,
                                 percents=(50, 80, 95)) -> DataFrame:
    """Truncated mean and rank-based percentiles of node tenure, per known region."""
    tenure = node_tenure(nodes).select("region_id", F.col("number_of_days").alias("value"))
    stats = rank_share_percentiles(tenure, ["region_id"], "value", percents,
                                   extra_aggs=lambda: [
                                       F.sum(F.col("value") * F.col("cnt")).alias("_total"),
                                       F.sum("cnt").alias("_n")])
    joined = regions.select("region_id", "region_name").join(stats, "region_id", "left")
    return joined.select(
        "region_id", "region_name",
        trunc_div("_total", "_n").alias("avg_number_of_days_in_node"),
        *[F.col(f"perc_{p}th").cast("long") for p in percents])


def node_stays(nodes: DataFrame) -> DataFrame:
    """Back-to-back intervals on one region and node merged into stays; closed stays only."""
    iv = distinct_intervals(nodes).withColumn(
        "end_date", F.when(is_open_end("end_date"), F.lit(None).cast("date")).otherwise(F.col("end_date")))
    order = Window.partitionBy("customer_id").orderBy("start_date", F.col("end_date").asc_nulls_last(),
                                                      "region_id", "node_id")
    prev_end = F.lag("end_date").over(order)
    continues = ((F.lag("region_id").over(order) == F.col("region_id"))
                 & (F.lag("node_id").over(order) == F.col("node_id"))
                 & (F.date_add(prev_end, 1) == F.col("start_date")))
    flagged = iv.withColumn("new_stay", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    runs = flagged.withColumn("stay_no", F.sum("new_stay").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stays = (runs.groupBy("customer_id", "stay_no")
             .agg(F.first("region_id").alias("region_id"), F.first("node_id").alias("node_id"),
                  F.min("start_date").alias("start_date"),
                  F.max_by("end_date", F.struct("start_date", F.col("end_date").isNull()))
                  .alias("end_date"),
                  F.count_if(F.col("end_date").isNull()).alias("_open")))
    return (stays.where((F.col("_open") == 0) & F.col("end_date").isNotNull())
            .select("customer_id", "region_id", "node_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("long").alias("number_of_days")))


def average_days_before_reallocation(nodes: DataFrame) -> DataFrame:
    """Number of closed stays and their mean length, rounded half up to one decimal."""
    stays = node_stays(nodes)
    return stays.agg(F.count("*").alias("number_of_stays"),
                     round_half_up(F.sum("number_of_days"), F.count("*"), 1).cast("double")
                     .alias("avg_days"))


def stay_percentiles_by_region(nodes: DataFrame, regions: DataFrame,
                               percents=(50, 80, 95)) -> DataFrame:
    """Per known region: stay count and rank-based 50th, 80th and 95th percentile of stay length."""
    stays = node_stays(nodes).select("region_id", F.col("number_of_days").alias("value"))
    stats = rank_share_percentiles(stays, ["region_id"], "value", percents,
                                   extra_aggs=lambda: [F.sum("cnt").alias("_n")])
    joined = regions.select("region_id", "region_name").join(stats, "region_id", "left")
    return joined.select("region_id", "region_name",
                         F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("number_of_stays"),
                         *[F.col(f"perc_{p}th").cast("long") for p in percents])


def current_node_assignment(nodes: DataFrame) -> DataFrame:
    """Each customer's open assignment with the latest start (ties: smallest region, node)."""
    open_iv = distinct_intervals(nodes).where(is_open_end("end_date"))
    pick = F.min(F.struct((-F.unix_date("start_date")).alias("k"), "region_id", "node_id"))
    return (open_iv.groupBy("customer_id")
            .agg(pick.alias("p"), F.count("*").alias("open_intervals"))
            .select("customer_id", F.col("p.region_id").alias("region_id"),
                    F.col("p.node_id").alias("node_id"),
                    F.date_from_unix_date(-F.col("p.k")).alias("since"), "open_intervals"))


def merged_coverage(nodes: DataFrame, horizon_col: F.Column) -> DataFrame:
    """Per customer, region and node: maximal covered day ranges, capped at the horizon.

    Overlapping or adjacent intervals merge, so each customer is counted once
    per day however dirty its history is.
    """
    iv = (nodes.select("customer_id", "region_id", "node_id", "start_date",
                       F.when(is_open_end("end_date"), horizon_col)
                       .otherwise(F.least(F.col("end_date"), horizon_col)).alias("end_date"))
          .where(F.col("start_date") <= F.col("end_date")))
    iv = dealt_by(iv, "customer_id", "region_id", "node_id")
    order = Window.partitionBy("customer_id", "region_id", "node_id").orderBy("start_date", "end_date")
    reach = F.max(F.unix_date("end_date")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = iv.withColumn("new_run", F.when(
        F.coalesce(F.unix_date("start_date") <= reach + 1, F.lit(False)), 0).otherwise(1))
    runs = flagged.withColumn("run_no", F.sum("new_run").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy("customer_id", "region_id", "node_id", "run_no")
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")))


def daily_node_occupancy(nodes: DataFrame, horizon=None) -> DataFrame:
    """Distinct customers on each region and node for each day up to the horizon.

    Counted as a running sum of +1 at each coverage start and -1 the day after
    its end, aggregated per (region, node, day): the work grows with the
    number of intervals, not with customers x days.
    """
    spark = nodes.sparkSession
    if horizon is None:
        h = nodes.agg(F.last_day(F.max("start_date")).alias("horizon"))
    else:
        h = spark.range(1).select(F.lit(horizon).cast("date").alias("horizon"))
    cov = merged_coverage(nodes.crossJoin(F.broadcast(h)), F.col("horizon"))
    events = cov.select("region_id", "node_id", F.col("start_date").alias("day"), F.lit(1).alias("d")).unionByName(
        cov.select("region_id", "node_id", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("d")))
    changes = events.groupBy("region_id", "node_id", "day").agg(F.sum("d").alias("d"))
    per_node = Window.partitionBy("region_id", "node_id").orderBy("day")
    levels = (changes.withColumn("level", F.sum("d").over(per_node.rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)))
              .withColumn("next_day", F.lead("day").over(per_node))
              .where(F.col("level") > 0))
    return levels.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("occupancy_date"),
        "region_id", "node_id", F.col("level").cast("long").alias("number_of_customers"))


def node_interval_checks(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per customer and issue, how often its history breaks a rule.

    One grouped count of identical rows gives both the distinct intervals and
    their extra copies, so the history is read once.
    """
    grouped = nodes.groupBy(*NODE_COLUMNS).agg(F.count("*").alias("_copies"))
    known = regions.select("region_id", F.lit(True).alias("_known"))
    iv = grouped.join(known, "region_id", "left")
    order = Window.partitionBy("customer_id").orderBy("start_date", F.col("end_date").asc_nulls_last(),
                                                      "region_id", "node_id")
    prev_end = F.lag("end_date").over(order)
    has_prev = F.lag("start_date").over(order).isNotNull()
    prev_open = has_prev & (prev_end.isNull() | (prev_end == F.lit(OPEN_END_MARKER)))
    flags = iv.select(
        "customer_id",
        (F.col("_copies") - 1).alias("copies"),
        (F.col("end_date") < F.col("start_date")).alias("inverted"),
        (has_prev & (prev_open | (F.col("start_date") <= prev_end))).alias("overlap"),
        (has_prev & ~prev_open & (F.col("start_date") > F.date_add(prev_end, 1))).alias("gap"),
        F.col("_known").isNull().alias("unknown_region"),
        is_open_end("end_date").alias("is_open"))
    per = (flags.groupBy("customer_id")
           .agg(F.sum("copies").alias("repeated_row"),
                F.count_if("inverted").alias("inverted"), F.count_if("overlap").alias("overlap"),
                F.count_if("gap").alias("gap"), F.count_if("unknown_region").alias("unknown_region"),
                F.greatest(F.count_if("is_open") - 1, F.lit(0)).alias("several_open")))
    issues = ["repeated_row", "inverted", "overlap", "gap", "unknown_region", "several_open"]
    return (per.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).cast("long").alias("occurrences"))
        for i in issues])).alias("x"))
        .select("customer_id", "x.issue", "x.occurrences")
        .where(F.col("occurrences") > 0))
