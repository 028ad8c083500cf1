"""ledgerlens: Spark analytics for a bank ledger, storage-node history and
balance-driven storage allocation.

Layout:
    sources/    typed readers for the bank tables, the raw feed parser, table writers
    functions/  column expressions shared by many analyses (signed amounts, months, rounding)
    operators/  lazy DataFrame -> DataFrame analyses (balances, activity, nodes, allocation)
    plans/      end-to-end jobs taking (spark, data_dir), with reference SQL for tests
    streaming/  Structured Streaming versions of the live-balance and feed-load jobs
"""

__version__ = "0.1.0"
