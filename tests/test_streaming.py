"""Streams in several micro-batches, with late rows, redelivered copies, a stop
and restart, and a replayed batch, end equal to their batch versions."""

import glob
import os
import shutil
import uuid

from pyspark.sql import functions as F

from ledgerlens.operators import balances
from ledgerlens.sources import appends
from ledgerlens.sources.tables import read_feed, read_ledger
from ledgerlens.streaming import feed_stream, ledger_stream
from test_loads import check_append_table


def split_into_files(df, order_col, parts, folder):
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_stream_survives_restart_and_redelivery(spark, small_dir, scratch):
    base = f"{scratch}/ledger-stream-{uuid.uuid4().hex}"
    txns = read_ledger(spark, small_dir)
    files = split_into_files(txns, "id_transaction", 5, f"{base}/parts")
    source, store, ckpt = f"{base}/source", f"{base}/store", f"{base}/ckpt"
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    outputs = ("balance", "month", "customer")
    q = ledger_stream.start_balance_stream(
        ledger_stream.read_ledger_stream(spark, source, max_files_per_trigger=1), store, ckpt, outputs)
    q.awaitTermination()
    # Compact what has been processed so far; later batches build on the snapshot.
    assert ledger_stream.compact_store(spark, store) is not None
    # The rest arrives later, plus a second delivery of an early file.
    for f in files[2:]:
        shutil.copy(f, source)
    shutil.copy(files[0], f"{source}/redelivered.parquet")
    q = ledger_stream.start_balance_stream(
        ledger_stream.read_ledger_stream(spark, source, max_files_per_trigger=1), store, ckpt, outputs)
    q.awaitTermination()

    assert same(ledger_stream.running_balances(spark, store), balances.running_balance(txns).drop("amount"))
    assert same(ledger_stream.monthly_balances(spark, store), balances.monthly_balances(txns))
    want_alloc = balances.current_balances(txns, as_of="9999-12-30").drop("last_txn_date")
    assert same(ledger_stream.current_allocation(spark, store), want_alloc)
    late = ledger_stream.late_arrivals(spark, store).agg(F.sum("late_rows")).first()[0]
    assert late > 0
    # A second snapshot, covering every batch, reads back the same final state.
    ledger_stream.compact_store(spark, store)
    assert same(ledger_stream.running_balances(spark, store), balances.running_balance(txns).drop("amount"))
    assert same(ledger_stream.current_allocation(spark, store), want_alloc)
    assert ledger_stream.late_arrivals(spark, store).agg(F.sum("late_rows")).first()[0] == late


def test_replayed_batch_is_not_counted_twice(spark, small_dir, scratch):
    store = f"{scratch}/replay-{uuid.uuid4().hex}"
    txns = read_ledger(spark, small_dir)
    first = txns.where(F.col("id_transaction") % 2 == 0)
    second = txns.where(F.col("id_transaction") % 2 == 1)
    ledger_stream.process_batch(first, 0, store, ("customer",))
    ledger_stream.process_batch(second, 1, store, ("customer",))
    ledger_stream.process_batch(second, 1, store, ("customer",))
    want = balances.current_balances(txns, as_of="9999-12-30").drop("last_txn_date")
    assert same(ledger_stream.current_allocation(spark, store), want)


def test_feed_stream_matches_batch_load(spark, small_dir, scratch):
    base = f"{scratch}/feed-stream-{uuid.uuid4().hex}"
    feed = read_feed(spark, small_dir)
    txns = read_ledger(spark, small_dir)
    files = split_into_files(feed, "received_at", 4, f"{base}/parts")
    source, store, ckpt = f"{base}/source", f"{base}/store", f"{base}/ckpt"
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    feed_stream.start_feed_stream(feed_stream.read_feed_stream(spark, source, 1), txns, store, ckpt).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, source)
    feed_stream.start_feed_stream(feed_stream.read_feed_stream(spark, source, 1), txns, store, ckpt).awaitTermination()

    check_append_table(spark, feed, txns, store)
    # Neither a batch load nor a second stream over the same feed adds anything.
    appends.record_messages(feed, appends.last_posting_id(txns), store)
    feed_stream.start_feed_stream(feed_stream.read_feed_stream(spark, source, 2), txns, store, f"{base}/again").awaitTermination()
    check_append_table(spark, feed, txns, store)


def test_late_rows_do_not_depend_on_batches(spark, small_dir, scratch):
    txns = read_ledger(spark, small_dir)
    latest, late = {}, []
    for row in sorted(txns.distinct().collect(), key=lambda r: r.id_transaction):
        before = latest.get(row.customer_id, row.txn_date)
        if before > row.txn_date:
            late.append((row.txn_date.replace(day=1), row.customer_id, (before - row.txn_date).days))
        latest[row.customer_id] = max(before, row.txn_date)
    want = {(m, sum(x[0] == m for x in late), len({x[1] for x in late if x[0] == m}), max(x[2] for x in late if x[0] == m))
            for m in {x[0] for x in late}}
    assert late
    for batches in (1, 5):
        store = f"{scratch}/late-{uuid.uuid4().hex}"
        for i in range(batches):
            ledger_stream.process_batch(txns.where(F.col("id_transaction") % batches == i), i, store, ())
        assert {tuple(r) for r in ledger_stream.late_arrivals_by_month(spark, store).collect()} == want


def test_one_batch_is_neither_compared_with_earlier_ones_nor_shuffled_again(spark, small_dir, scratch):
    """What a ledger arriving at once writes holds every key once, so reading it takes no exchange."""
    store = f"{scratch}/first-batch-{uuid.uuid4().hex}"
    txns = read_ledger(spark, small_dir)
    ledger_stream.process_batch(txns, 0, store, ("balance", "month"))
    balance, month = ledger_stream.running_balances(spark, store), ledger_stream.monthly_balances(spark, store)
    for table in (balance, month):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert same(balance, balances.running_balance(txns).drop("amount"))
    assert same(month, balances.monthly_balances(txns))
