"""The raw transaction feed: validation, first-delivery selection, quarantine.

Every feed field is text. After trimming white space, a message is valid when:

* customer_ref is 1 to 18 ASCII digits (leading zeros allowed);
* txn_date is an existing calendar date written YYYY-MM-DD;
* txn_type, lower-cased, is deposit, purchase or withdrawal;
* txn_amount is ASCII digits only, with value at most 2147483647.

NULL or empty fields are invalid. Only the first delivery of a feed_ref
counts: the earliest received_at, and of different rows that share it the
smallest by their fields, NULL last (identical copies are one delivery, the
others are redelivered). Later deliveries are ignored however late.

Scale: copies are collapsed by a grouped count (map-side partial
aggregation), the first delivery per feed_ref is a grouped ``min`` of a
struct, and rows are expanded back to their multiplicity only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import KNOWN_TYPES, strip_white_space, utc_date
from ledgerlens.operators.sequence import dense_sequence

RAW_FIELDS = ["customer_ref", "txn_date", "txn_type", "txn_amount"]
FEED_COLUMNS = ["feed_ref", *RAW_FIELDS, "received_at"]
ACCEPTED_COLUMNS = ["feed_ref", "customer_id", "txn_date", "txn_type", "txn_amount",
                    "received_at", "id_transaction"]
MAX_INT = 2147483647


def trimmed(c: str) -> Column:
    """Field with leading and trailing white space removed."""
    return strip_white_space(c)


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Input columns plus parsed values and the first failing check (``reason``, NULL if valid)."""
    cust = trimmed("customer_ref")
    date_txt = trimmed("txn_date")
    typ = F.lower(trimmed("txn_type"))
    amt = trimmed("txn_amount")
    parsed_date = F.try_to_date(date_txt, "yyyy-MM-dd")
    amt_digits = F.regexp_replace(amt, "^0+", "")
    ok_customer = F.coalesce(cust.rlike(r"^[0-9]{1,18}$"), F.lit(False))
    ok_date = F.coalesce(date_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed_date.isNotNull()
                         & (F.year(parsed_date) >= 1), F.lit(False))
    ok_type = F.coalesce(typ.isin(*KNOWN_TYPES), F.lit(False))
    ok_amount = F.coalesce(amt.rlike(r"^[0-9]+$") & (
        (F.length(amt_digits) < 10)
        | ((F.length(amt_digits) == 10) & (amt_digits <= F.lit(str(MAX_INT))))), F.lit(False))
    reason = (F.when(~ok_customer, "bad_customer").when(~ok_date, "bad_date")
              .when(~ok_type, "bad_type").when(~ok_amount, "bad_amount"))
    return feed.select(
        "*",
        reason.alias("reason"),
        F.when(ok_customer, cust.cast("long")).alias("p_customer_id"),
        F.when(ok_date, parsed_date).alias("p_txn_date"),
        F.when(ok_type, typ).alias("p_txn_type"),
        F.when(ok_amount, amt.cast("long")).cast("int").alias("p_txn_amount"))


def delivery_order() -> Column:
    """What a feed_ref's first delivery is the smallest of: receipt time, then raw fields with NULL last."""
    fields = [c for f in RAW_FIELDS for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))]
    return F.struct("received_at", *fields)


def deliveries(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct feed rows not in ``known``, with their number of ``copies`` and ``is_first``.

    ``known`` has messages recorded earlier, one row each, and ``again``: whether the
    feed may hold them once more. As many copies of those are left out as were
    recorded, and no other delivery of a known feed_ref is its first.
    """
    counted = feed.select(*FEED_COLUMNS, F.lit(1).alias("n"), F.lit(False).alias("old"))
    if known is not None:
        counted = counted.unionByName(known.select(*FEED_COLUMNS, F.when(F.col("again"), -1).otherwise(0).alias("n"), F.lit(True).alias("old")))
    distinct = counted.groupBy(*FEED_COLUMNS).agg(F.sum("n").alias("copies"), F.max("old").alias("old"))
    firsts = distinct.groupBy("feed_ref").agg(F.min(delivery_order()).alias("_first"), F.max("old").alias("_known"))
    return (distinct.where(F.col("copies") > 0).drop("old").join(firsts, "feed_ref")
            .withColumn("is_first", ~F.col("_known") & F.col("_first").eqNullSafe(delivery_order()))
            .drop("_first", "_known"))


def judged_messages(delivered: DataFrame) -> DataFrame:
    """One row per message of ``delivered`` (see :func:`deliveries`): its fields, their parsed values and
    ``reason``, NULL for the messages that the ledger takes."""
    checked = parsed_feed(delivered)
    each = checked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    first = F.col("is_first") & (F.col("_copy") == 1)
    return each.withColumn("reason", F.when(first, F.col("reason")).otherwise("redelivered")).drop("copies", "is_first", "_copy")


def first_valid_deliveries(feed: DataFrame) -> DataFrame:
    """One row per feed_ref whose first delivery is valid, without ledger ids yet.

    The smallest row of a reference, in the order of :func:`deliveries`, is
    its first delivery, so one grouped minimum finds it whole.
    """
    firsts = (feed.where(F.col("feed_ref").isNotNull()).groupBy("feed_ref")
              .agg(F.min(delivery_order()).alias("first"))
              .select("feed_ref", "first.*").select(*FEED_COLUMNS))
    p = parsed_feed(firsts).where(F.col("reason").isNull())
    return p.select("feed_ref", F.col("p_customer_id").alias("customer_id"),
                    F.col("p_txn_date").alias("txn_date"), F.col("p_txn_type").alias("txn_type"),
                    F.col("p_txn_amount").alias("txn_amount"), "received_at")


def quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row the load does not accept, with its reason, repeats counted.

    Copies beyond the first delivery are 'redelivered'; a rejected first
    delivery carries the name of its first failing check.
    """
    return judged_messages(deliveries(feed)).where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def assign_ledger_ids(accepted: DataFrame, id_floor: DataFrame) -> DataFrame:
    """Give accepted rows new posting ids above ``id_floor`` (a one-row frame
    with column ``id_floor``), in (received_at, feed_ref) order.

    Numbered by ``dense_sequence`` with receipt days as coarse buckets and
    2**20-microsecond (about one second) slices as fine buckets.
    """
    floor = id_floor.select(F.coalesce(F.col("id_floor"), F.lit(0)).cast("long").alias("_floor"))
    rows = accepted.crossJoin(F.broadcast(floor))
    micros = F.unix_micros("received_at")
    return dense_sequence(rows, utc_date("received_at"), F.shiftright(micros, 20),
                          ["received_at", "feed_ref"], out_col="id_transaction",
                          start=F.col("_floor") + 1).select(*ACCEPTED_COLUMNS)


def accepted_feed_rows(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The load's result without writing anything: first valid deliveries with
    new posting ids above every id already in ``ledger``."""
    floor = ledger.agg(F.max("id_transaction").alias("id_floor"))
    return assign_ledger_ids(first_valid_deliveries(feed), floor)


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Accepted feed rows received (date read in UTC) after the last day of their month, per month."""
    acc = first_valid_deliveries(feed)
    late = acc.where(utc_date("received_at") > F.last_day("txn_date"))
    signed = F.when(F.col("txn_type") == "deposit", F.col("txn_amount")).otherwise(-F.col("txn_amount"))
    return (late.groupBy(F.trunc("txn_date", "month").alias("txn_month"))
            .agg(F.count("*").alias("late_rows"),
                 F.count_distinct("customer_id").alias("late_customers"),
                 F.sum(signed.cast("long")).alias("late_net_amount")))
