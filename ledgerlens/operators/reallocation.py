"""How much data customer reallocations move between nodes, and where customers should move next."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start, signed_amount
from ledgerlens.operators.balances import current_balances
from ledgerlens.operators.ledger import distinct_rows
from ledgerlens.operators.nodes import current_node_assignment
from ledgerlens.session import dealt_by

#: A node's customers are summed up in so many parts, so that no task orders a whole node.
PARTS = 4096


def customer_moves(nodes: DataFrame) -> DataFrame:
    """Assignments on another node than the customer's one before.

    Of assignments with the same start only that with the smallest region, then
    node, counts. Columns: customer_id, start_date, from and to region and node.
    """
    starts = (nodes.groupBy("customer_id", "start_date").agg(F.min(F.struct("region_id", "node_id")).alias("place"))
              .withColumn("before", F.lag("place").over(Window.partitionBy("customer_id").orderBy("start_date"))))
    return starts.where(F.col("before").isNotNull() & (F.col("before") != F.col("place"))).select(
        "customer_id", "start_date", F.col("before.region_id").alias("from_region_id"), F.col("before.node_id").alias("from_node_id"),
        F.col("place.region_id").alias("to_region_id"), F.col("place.node_id").alias("to_node_id"))


def node_transfer_volume(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Moves and moved data per month and pair of nodes.

    A move carries the customer's balance at the end of the day before, or 0 if
    that is negative. Moves and daily totals of the ledger are laid in one order
    per customer and summed up along it, so no ledger row meets more than one
    other, and a customer's window holds days instead of rows.
    """
    flows = distinct_rows(txns).groupBy("customer_id", F.col("txn_date").alias("day")).agg(F.sum(signed_amount()).alias("flow"))
    moves = customer_moves(nodes)
    places = [c for c in moves.columns if c.endswith("_id") and c != "customer_id"]
    timeline = moves.withColumnRenamed("start_date", "day").withColumn("flow", F.lit(None).cast("long")).unionByName(
        flows, allowMissingColumns=True)
    # On one day the move comes first, as it carries only what was there before.
    order = Window.partitionBy("customer_id").orderBy("day", F.col("flow").isNotNull())
    balance = F.coalesce(F.sum("flow").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    carried = timeline.withColumn("carried", floor_zero(balance)).where("flow is null and to_node_id is not null")
    return carried.groupBy(month_start("day").alias("move_month"), *places).agg(
        F.count("*").alias("moves"), F.sum("carried").alias("data_moved"))


def target_nodes(held: list[int]) -> tuple[list[int], list[int], Fraction]:
    """Where the data of each node of a region should go.

    Lay the nodes' data end to end, the fullest node first, and cut the line into
    as many equal segments as there are nodes. Every segment then goes to one node
    that has no data in it. The segment's length is the larger of the mean and
    what the other nodes must take of the fullest, which leaves such a node for
    every segment. Returns each node's start on the line, each segment's node,
    and the length.
    """
    n = len(held)
    order = sorted(range(n), key=lambda i: (-held[i], i))
    length = max(Fraction(sum(held), n), Fraction(max(held), n - 1))
    starts, total = [0] * n, 0
    barred: list[set[int]] = [set() for _ in range(n)]
    for i in order:
        starts[i] = total
        total += held[i]
        if held[i]:
            for segment in range(int(starts[i] / length), int((total - 1) / length) + 1):
                barred[segment].add(i)
    taker: dict[int, int] = {}  # segment of each node

    def place(segment: int) -> None:
        """Give the segment a node, moving other segments along a shortest chain if need be."""
        came_from: dict[int, int] = {}
        queue = [segment]
        for current in queue:
            for node in range(n):
                if node in barred[current] or node in came_from:
                    continue
                came_from[node] = current
                if node in taker:
                    queue.append(taker[node])
                    continue
                while True:
                    owner = came_from[node]
                    previous = next((k for k, s in taker.items() if s == owner), None)
                    taker[node] = owner
                    if owner == segment:
                        return
                    node = previous

    for segment in sorted(range(n), key=lambda s: -len(barred[s])):
        place(segment)
    by_segment = {segment: node for node, segment in taker.items()}
    return starts, [by_segment[s] for s in range(n)], length


def _targets(region: pd.DataFrame) -> pd.DataFrame:
    """:func:`target_nodes` for the nodes of one region."""
    region = region.sort_values("node_id")
    ids = region["node_id"].tolist()
    if len(ids) == 1:
        starts, targets, length = [0], [0], Fraction(1)
    else:
        starts, targets, length = target_nodes([int(x) for x in region["held"]])
    return pd.DataFrame({
        "region_id": region["region_id"], "from_node_id": ids, "start": starts, "nodes": [ids] * len(ids),
        "targets": [[ids[t] for t in targets]] * len(ids), "top": max(length.numerator, 1), "bottom": length.denominator})


def plan_node_reallocation(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Move every placed customer to another node of its region, with the stored data evenly spread.

    No node gets more than the segment length of :func:`target_nodes` and one
    customer's data on top. Customers without data go to any other node by a hash.
    A region's only node keeps its customers.
    """
    data = current_balances(txns).select("customer_id", "data_allocated")
    placed = (current_node_assignment(nodes).select("customer_id", "region_id", F.col("node_id").alias("from_node_id"))
              .join(data, "customer_id", "left").withColumn("data_allocated", F.coalesce("data_allocated", F.lit(0)))
              .withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(PARTS))))
    node = ["region_id", "from_node_id"]
    parts = placed.groupBy(*node, "part").agg(F.sum("data_allocated").alias("held"))
    before = Window.unboundedPreceding, -1
    part_starts = parts.select(*node, "part", F.coalesce(F.sum("held").over(
        Window.partitionBy(*node).orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    # One row per storage node from here on.
    totals = parts.groupBy(*node).agg(F.sum("held").alias("held")).withColumnRenamed("from_node_id", "node_id")
    targets = (nodes.select("region_id", "node_id").distinct().join(totals, ["region_id", "node_id"], "left").fillna(0, ["held"])
               .groupBy("region_id").applyInPandas(
                   _targets, "region_id long, from_node_id long, start long, nodes array<long>, targets array<long>, top long, bottom long"))
    in_part = F.coalesce(F.sum("data_allocated").over(
        Window.partitionBy(*node, "part").orderBy("customer_id").rowsBetween(*before)), F.lit(0))
    position = F.col("start") + F.col("part_start") + F.col("in_part")
    exact = position.cast("decimal(28,0)") * F.col("bottom").cast("decimal(10,0)")
    segment = ((exact - exact % F.col("top")) / F.col("top")).cast("int")
    others = F.array_remove("nodes", F.col("from_node_id"))
    anywhere = F.get(others, F.pmod(F.xxhash64("customer_id", F.lit("node")), F.greatest(F.size(others), F.lit(1))).cast("int"))
    return (placed.withColumn("in_part", in_part).join(part_starts, [*node, "part"]).join(targets, node)
            .select("customer_id", "region_id", "from_node_id",
                    F.when(F.size("nodes") == 1, F.col("from_node_id")).when(F.col("data_allocated") == 0, anywhere)
                    .otherwise(F.get("targets", segment)).alias("to_node_id"), "data_allocated"))


def reallocated_nodes(nodes: DataFrame, plan: DataFrame, move_date=None) -> DataFrame:
    """The node history once ``plan`` is carried out: open assignments of customers that move end, new ones begin.

    ``move_date`` lies after every start in the history, by default one day after the latest.
    """
    day = (nodes.agg(F.date_add(F.max("start_date"), 1).alias("move_date")) if move_date is None
           else nodes.sparkSession.range(1).select(F.lit(move_date).cast("date").alias("move_date")))
    moving = plan.where("to_node_id <> from_node_id").crossJoin(F.broadcast(day))
    columns = ["customer_id", "region_id", "node_id", "start_date", "end_date"]
    is_open = F.col("end_date").isNull() | (F.col("end_date") == F.lit("9999-12-31").cast("date"))
    history = dealt_by(dealt_by(nodes.select(*columns), *columns).distinct(), "customer_id")
    closed = history.join(moving.select("customer_id", "move_date"), "customer_id", "left").withColumn(
        "end_date", F.when(is_open & F.col("move_date").isNotNull(), F.date_sub("move_date", 1)).otherwise(F.col("end_date")))
    opened = moving.select("customer_id", "region_id", F.col("to_node_id").alias("node_id"), F.col("move_date").alias("start_date"),
                           F.lit("9999-12-31").cast("date").alias("end_date"))
    return closed.select(*columns).distinct().unionByName(opened)
