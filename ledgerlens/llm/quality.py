"""Quality rules: surface statistics and an n-gram likelihood ratio for every document.

Words and word pairs are hashed into a fixed number of buckets. The share of
each bucket in trusted documents and in the whole corpus gives its log ratio; a
document's score is the mean log ratio of its n-grams, so long and short texts
compare. Trusted documents are dealt into two folds, and every document is scored
by the trusted texts of the other fold. So none is judged by its own words, and
the scores of trusted documents show where to draw the line at any corpus size.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import NON_WORD_CHARS, words
from ledgerlens.session import cut_lineage

#: A power of two.
BUCKETS = 16_384
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: N-grams, spread like the corpus, that are added to those of the trusted documents.
PRIOR_NGRAMS = 4 * BUCKETS
#: Percentage of trusted documents that may score below the line.
TRUSTED_BELOW = 1
#: Steps per unit of score in which the line is drawn, so that finding it takes the same memory for any number of scores.
LINE_STEPS = 100_000


def sorted_windows(hashes: Column) -> Column:
    """Every window of three words as (hash, first word), equal windows side by side."""
    return F.when(
        F.size(hashes) >= 3,
        F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("window"), i.alias("at")),
        )),
    ).otherwise(F.array().cast("array<struct<window:bigint,at:int>>"))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window which the text holds twice or more, first one included.

    ``windows`` must be a column of its own: an expression would be computed
    again for every element.
    """
    twice = F.filter(windows, lambda w, i: (
        (w["window"] == F.get(windows, i - 1)["window"]) | (w["window"] == F.get(windows, i + 1)["window"])))
    starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda acc, at: F.struct((at + 3).alias("end"), (acc["covered"] + at + 3 - F.greatest(acc["end"], at)).alias("covered")),
        lambda acc: acc["covered"],
    ).cast("long")


def ngrams(hashes: Column) -> Column:
    """Hashes of all words and of all pairs of neighbouring words."""
    pairs = F.zip_with(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, 2**30),
        lambda x, y: F.xxhash64(x, y))
    return F.concat(hashes, pairs)


def bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(BUCKETS - 1)


def _hashed(docs: DataFrame, *others: str) -> DataFrame:
    return docs.select("doc_id", "text", *others, words(F.col("text")).alias("words")).withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w)))


def fold() -> Column:
    """0 or 1 by a document's id."""
    return F.coalesce(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(2)), F.lit(0)).cast("int")


def pick_trusted(ids: DataFrame) -> DataFrame:
    """Every different ``doc_id``."""
    return ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: for the documents of either fold, the log ratio of each bucket.

    It compares the bucket's share in trusted texts of the other fold with that in
    all texts. Added ``PRIOR_NGRAMS`` keep ratios near zero where there is little trusted
    text; with none at all every ratio is zero.
    """
    # Joined before the words are hashed: where there are too many ids to send to every task, plain texts are shuffled.
    marked = _hashed(docs.select("doc_id", "text").join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left"), "trusted")
    fold_of = F.when(F.col("trusted"), fold()).alias("fold")
    grams = marked.select(fold_of, F.explode(ngrams(F.col("hashes"))).alias("ngram"))
    counts = grams.groupBy(bucket(F.col("ngram")).alias("bucket")).agg(
        F.count("*").alias("n"), F.count_if(F.col("fold") == 1).alias("n_0"), F.count_if(F.col("fold") == 0).alias("n_1"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    # The table of buckets has a fixed size.
    whole = Window.partitionBy()
    share = (F.col("n") + 1) / (F.sum("n").over(whole) + BUCKETS)

    def ratio(name: str) -> Column:
        return F.log((F.col(name) + PRIOR_NGRAMS * share) / (F.sum(name).over(whole) + PRIOR_NGRAMS) / share).alias(name)

    lists = every.select("bucket", ratio("n_0"), ratio("n_1")).agg(F.sort_array(F.collect_list(F.struct("bucket", "n_0", "n_1"))).alias("all"))
    return lists.select(F.array(F.col("all.n_0"), F.col("all.n_1")).alias("ratios"))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics, score and verdict of every document.

    ``trusted`` has the ids to learn from, as :func:`pick_trusted` gives them; all of them count.
    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of repeated words. ``kept`` also asks for a
    ``score`` that at most ``TRUSTED_BELOW`` percent of the trusted documents miss;
    without any, all others are kept. A null, empty or blank text has no words,
    score 0 and fails. Repeated rows give repeated results, a null id is never
    trusted, and further columns of the input are ignored.
    """
    scored = cut_lineage(score_quality(docs, log_ratios(docs, trusted)))
    passed = scored.where("not base_failed").join(trusted, "doc_id", "left_semi")
    step = F.floor(F.col("score") * LINE_STEPS)
    line = passed.agg(F.coalesce(F.percentile(step, F.lit(TRUSTED_BELOW / 100)) / LINE_STEPS, F.lit(float("-inf"))).alias("line"))
    return scored.crossJoin(F.broadcast(line)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.col("line"))).drop("line")


def score_quality(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Statistics and score of every document, as in :func:`judge_quality`, from given log ratios."""
    text, w = F.coalesce(F.col("text"), F.lit("")), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(NON_WORD_CHARS)) != "")
    grams = F.col("grams")
    facts = _hashed(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        fold().alias("fold"),
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        sorted_windows(F.col("hashes")).alias("windows"),
        ngrams(F.col("hashes")).alias("grams"),
    )
    total = F.aggregate(grams, F.lit(0.0), lambda acc, g: acc + F.get(F.get("ratios", F.col("fold")), bucket(g).cast("int")))
    scored = facts.join(F.broadcast(ratios)).select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"),
        F.when(F.size(grams) > 0, F.round(total / F.size(grams), 9)).otherwise(0.0).alias("score"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "score",
    )
