"""Loading and writing jobs: idempotent feed load, complete quarantine,
exact round trips of written tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import allocation, balances, ledger
from ledgerlens.plans import loads
from ledgerlens.sources import appends, store
from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import read_feed, read_ledger, read_nodes, read_regions, table_path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_load_twice_appends_nothing_twice(spark, small_dir):
    first = loads.load_transaction_feed(spark, small_dir).collect()
    second = loads.load_transaction_feed(spark, small_dir).collect()
    assert sorted(first) == sorted(second)
    path = appends.appends_path(spark, table_path(small_dir, "customer_transactions"))
    assert same(appends.quarantined_rows(spark, path), feed_ops.quarantine(read_feed(spark, small_dir)))
    ledger_max = read_ledger(spark, small_dir).agg(F.max("id_transaction")).first()[0]
    ids = sorted(r.id_transaction for r in first)
    assert ids[0] > ledger_max and len(set(ids)) == len(ids)


def check_append_table(spark, feed, txns, path):
    """All messages recorded once, as one batch load of the whole feed would."""
    loaded = appends.loaded_rows(spark, path)
    assert same(loaded.drop("id_transaction"), feed_ops.first_valid_deliveries(feed))
    assert same(appends.quarantined_rows(spark, path), feed_ops.quarantine(feed))
    ids = loaded.agg(F.count("*"), F.count_distinct("id_transaction"), F.min("id_transaction")).first()
    assert ids[0] == ids[1] and ids[2] > appends.last_posting_id(txns)


def test_an_unpublished_load_is_ignored_and_redone(spark, odd_dir, scratch, monkeypatch):
    feed, txns = read_feed(spark, odd_dir), read_ledger(spark, odd_dir)
    path = f"{scratch}/appends-{uuid.uuid4().hex}"
    publish = appends._publish
    with monkeypatch.context() as stop:
        stop.setattr(appends, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            appends.record_messages(feed, 0, path)
    assert appends.loaded_rows(spark, path).count() == 0

    calls = []

    def late(spark_, path_, commit):
        """Another load takes the number first."""
        if not calls:
            calls.append(commit)
            half = feed.where(F.crc32("feed_ref") % 2 == 0)
            appends.record_messages(half, appends.last_posting_id(txns), path, "another stream", 0)
        return publish(spark_, path_, commit)

    monkeypatch.setattr(appends, "_publish", late)
    appends.record_messages(feed, appends.last_posting_id(txns), path)
    assert [c.writer for c in appends.commits(spark, path)] == ["another stream", "batch"]
    check_append_table(spark, feed, txns, path)


def test_whole_ledger_holds_posted_and_loaded_rows_once(spark, small_dir):
    ledger = loads.ledger_after_load(spark, small_dir)
    txns, feed = read_ledger(spark, small_dir), read_feed(spark, small_dir)
    assert same(ledger.where("feed_ref is null").select(*txns.columns), txns.distinct())
    assert ledger.where("feed_ref is not null").count() == feed_ops.first_valid_deliveries(feed).count()
    assert ledger.count() == ledger.select("id_transaction").distinct().count()
    # Month ends of closed months follow from it.
    horizon = balances.default_horizon(txns)
    dense = balances.month_end_balances_dense(ledger, horizon)
    restated = loads.closed_month_restatement(spark, small_dir)
    wrong = restated.join(dense, ["customer_id", "end_of_month"], "left").where("not new_closing_balance <=> closing_balance")
    assert restated.count() > 0 and wrong.count() == 0


def test_every_feed_row_is_accepted_or_quarantined_once(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    accepted = feed_ops.first_valid_deliveries(feed)
    quarantined = feed_ops.quarantine(feed)
    assert accepted.count() + quarantined.count() == feed.count()
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"redelivered", "bad_customer", "bad_date", "bad_type", "bad_amount"}
    # Accepted rows are valid by construction: canonical types and amounts within 32 bits.
    bad = accepted.where(~F.col("txn_type").isin("deposit", "purchase", "withdrawal")
                         | F.col("txn_amount").isNull() | (F.col("txn_amount") < 0))
    assert bad.count() == 0


def test_written_bank_tables_read_back_unchanged(spark, odd_dir):
    out = {r.table_name: r.rows_written for r in loads.setup_bank_tables(spark, odd_dir).collect()}
    assert out == {"regions": read_regions(spark, odd_dir).count(),
                   "customer_nodes": read_nodes(spark, odd_dir).count(),
                   "customer_transactions": read_ledger(spark, odd_dir).count()}
    tables = store.write_bank_tables(spark, odd_dir)
    assert same(tables["regions"], read_regions(spark, odd_dir))
    assert same(tables["customer_nodes"], read_nodes(spark, odd_dir))
    assert same(tables["customer_transactions"], read_ledger(spark, odd_dir))
    assert all(f.nullable for t in tables.values() for f in t.schema.fields)
    written = loads.normalize_node_intervals(spark, odd_dir)
    assert written.count() == read_nodes(spark, odd_dir).count()
    assert written.where(F.col("end_date") == F.lit("9999-12-31").cast("date")).count() == 0


def test_day_totals_give_the_stated_requirements_of_their_ledger_in_one_shuffle(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    totals = balances.day_totals(ledger.distinct_rows(txns)).localCheckpoint()
    got, want = allocation.stated_requirements(totals), allocation.stated_requirements(txns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = allocation.stated_requirements(totals)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum("REPARTITION_BY_NUM" in line and "Reused" not in line for line in plan.splitlines()) == 1
