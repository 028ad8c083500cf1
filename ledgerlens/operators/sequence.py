"""Dense sequence numbers without a global sort in one task.

``dense_sequence`` numbers rows 1, 2, ... in a total order. The order must
start with two monotone bucket keys: a coarse key (such as a day) and a fine
key inside it (such as an id block or a second). Rows are counted per fine
bucket; the fine buckets of each coarse bucket get prefix offsets from a
window over that coarse bucket; the coarse buckets get offsets from one small
window over the coarse keys (bounded by the calendar); each row adds its row
number inside its fine bucket. No task ever holds more than one fine bucket
of rows, the fine buckets of one coarse bucket, or the list of coarse keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(df: DataFrame, coarse: Column, fine: Column, order: list,
                   out_col: str = "seq_id", start: Column | int = 1) -> DataFrame:
    """Add ``out_col`` = start - 1 + the row's position in (coarse, fine, *order) order."""
    keyed = (df.withColumn("_coarse", coarse).withColumn("_fine", fine)
             .repartition("_coarse", "_fine"))
    buckets = keyed.groupBy("_coarse", "_fine").agg(F.count("*").alias("_n"))
    coarse_totals = buckets.groupBy("_coarse").agg(F.sum("_n").alias("_cn"))
    coarse_offsets = coarse_totals.withColumn("_coff", F.coalesce(F.sum("_cn").over(
        Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (buckets.join(coarse_offsets.select("_coarse", "_coff"), "_coarse")
               .withColumn("_off", F.col("_coff") + F.coalesce(F.sum("_n").over(
                   Window.partitionBy("_coarse").orderBy("_fine")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_coarse", "_fine", "_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    within = keyed.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_coarse", "_fine").orderBy(*order)))
    # Null-safe keys keep both sides on one plan, so the input is scanned and shuffled once.
    o = offsets.select(F.col("_coarse").alias("_oc"), F.col("_fine").alias("_of"), "_off")
    cond = [within["_coarse"].eqNullSafe(o["_oc"]), within["_fine"].eqNullSafe(o["_of"])]
    return (within.join(o, cond)
            .withColumn(out_col, (base - 1 + F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_coarse", "_fine", "_oc", "_of", "_off", "_pos"))
