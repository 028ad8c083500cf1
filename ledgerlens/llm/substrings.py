"""Remove passages that repeat across documents or within one.

Texts are cut into sentences and every run of several consecutive sentences is
hashed. So that a passage that starts or ends inside a sentence is found too,
spans of fixed length are hashed as well, at places that depend only on the
words around them. Runs and spans meet in one join over all documents; words in
one whose first occurrence is elsewhere are removed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import Hasher, bytes_hasher, text_runs, word_spans

#: A run takes two sentences at least, and as many as it needs to reach this number of words.
MIN_WORDS = 20
#: One word in so many also ends a sentence, by its hash: texts without punctuation are cut alike wherever they stand.
WORDS_PER_CUT = 32
#: Longer sentences are cut after so many words, which also catches one word said over and over.
MAX_SENTENCE_WORDS = 64
#: Any so many words in a row that stand elsewhere too are found, wherever they start.
PASSAGE_WORDS = 50
#: Of every such passage one span of this length is hashed at least; up to the difference may stay at either end.
SPAN_WORDS = 40
#: More words than any run has. A run's place is its first word times this, plus its words: one number takes less room in the join.
PLACE_UNIT = 4 * MAX_SENTENCE_WORDS
_ENDS = np.isin(np.arange(256), [*b".!?"])
_NO_ID = np.iinfo(np.int64).max


def sentence_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of every sentence, and row, hash and first byte of every word."""
    starts, ends, row = word_spans(data, offsets)
    hashes = bytes_hasher(data).spans(starts, ends)
    if not len(starts):
        return starts, row, hashes, starts
    lines = np.append(0, np.cumsum(data == 10))
    cut = _ENDS[data[ends - 1]] | (hashes % np.uint64(WORDS_PER_CUT) == 0)
    first = np.append(True, cut[:-1] | (row[1:] != row[:-1]) | (lines[starts[1:]] != lines[starts[:-1]]))
    first = np.flatnonzero(first)
    more = (np.diff(np.append(first, len(starts))) - 1) // MAX_SENTENCE_WORDS
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    first = np.sort(np.concatenate([first, np.repeat(first, more) + step * MAX_SENTENCE_WORDS]))
    return first, row, hashes, starts


def sentence_runs(first: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each shortest run that starts or ends at a sentence and is long enough."""
    bounds = np.append(first, len(row))
    number = np.arange(len(first))
    forward = np.maximum(np.searchsorted(bounds, first + MIN_WORDS), number + 2)
    backward = np.minimum(np.searchsorted(bounds, bounds[1:] - MIN_WORDS, "right") - 1, number - 1)
    spans = np.unique(np.concatenate([
        np.stack([number, forward], 1)[forward <= len(first)], np.stack([backward, number + 1], 1)[backward >= 0]]), axis=0)
    start, end = bounds[spans[:, 0]], bounds[spans[:, 1]]
    inside = row[start] == row[end - 1]
    return start[inside], end[inside]


def chosen_spans(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """First word of the span with the smallest hash in every ``PASSAGE_WORDS`` words of a text; of equal ones, all."""
    passages = len(row) - PASSAGE_WORDS + 1
    if passages < 1:
        return np.zeros(0, np.int64)
    at = np.arange(len(row) - SPAN_WORDS + 1)
    spans = Hasher(hashes).spans(at, at + SPAN_WORDS)
    places = range(PASSAGE_WORDS - SPAN_WORDS + 1)
    least = spans[:passages].copy()
    for i in places:
        np.minimum(least, spans[i : i + passages], out=least)
    whole = row[:passages] == row[PASSAGE_WORDS - 1 :]
    chosen = np.zeros(len(at), bool)
    for i in places:
        chosen[i : i + passages] |= whole & (spans[i : i + passages] == least)
    return np.flatnonzero(chosen)


def _runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs; one that an earlier text of the same piece of the batch holds is marked and needs no join."""
    for part in parts:
        ids = part.column(1).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        keys = part.column(2).to_numpy(zero_copy_only=False)
        for base, data, offsets in text_runs(part.column(0)):
            first, row, hashes, _ = sentence_starts(data, offsets)
            if not len(first):
                continue
            start, end = sentence_runs(first, row)
            chosen = chosen_spans(hashes, row)
            start, end = np.append(start, chosen), np.append(end, chosen + SPAN_WORDS)
            span = Hasher(hashes).spans(start, end)
            opening = np.searchsorted(row, np.arange(len(offsets)))
            at = row[start]
            place = (start - opening[at]) * PLACE_UNIT + end - start
            order = np.lexsort((place, keys[base + at], ids[base + at], span))
            span, at, place = span[order], at[order], place[order]
            doc, key = ids[base + at], keys[base + at]
            again = np.append(False, span[1:] == span[:-1])[: len(span)]
            leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(span)))) if len(span) else span
            again &= (doc != doc[leader]) | (key != key[leader]) | (place != place[leader])
            span = np.where(again, key.view(np.uint64) + place.astype(np.uint64), span)
            # Runs of one text go together, so that what they have in common packs well.
            order = np.argsort(at, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[order]) for x in (doc, key, place, again, span.view(np.int64))],
                ["doc", "row_key", "place", "again", "span"])


def _without(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each text from the words that no removed run covers; counts the sentences that lose any."""
    for part in parts:
        text, removed = part.column(1), part.column(2)
        for base, data, offsets in text_runs(text):
            first, row, _, starts = sentence_starts(data, offsets)
            opening = np.searchsorted(row, np.arange(len(offsets)))
            texts, counts = [], []
            for i in range(len(offsets) - 1):
                places = removed[base + i].as_py()
                if not places:
                    texts.append(text[base + i].as_py())
                    counts.append(0)
                    continue
                covered = np.zeros(opening[i + 1] - opening[i], bool)
                for start, n_words in (divmod(place, PLACE_UNIT) for place in places):
                    covered[start : start + n_words] = True
                cuts = np.append(starts[opening[i] : opening[i + 1]], offsets[i + 1])
                cuts[0] = offsets[i]
                edges = cuts[np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]])))]
                texts.append(b"".join(data[a:b].tobytes() for a, b in edges.reshape(-1, 2)).decode())
                sentences = first[np.searchsorted(first, opening[i]) : np.searchsorted(first, opening[i + 1])] - opening[i]
                counts.append(int(np.logical_or.reduceat(covered, sentences).sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).slice(base, len(texts)), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                ["kept", "text", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``, and ``n_removed_sentences``.

    Cut are runs of whole sentences, and whatever else ``PASSAGE_WORDS`` words in
    a row share with another place, except for a few words at either end. A
    sentence counts as removed if it loses any word.

    The occurrence in the document with the smallest ``doc_id`` (null last), and
    there the earliest, is the first and stays. Rows equal in id and text count
    as one document and are treated alike. A text that is all repeated becomes
    empty; null texts stay null. The other columns stay, whatever their names; a
    column ``n_removed_sentences`` of the input is replaced.
    """
    key = F.xxhash64("doc_id", "text")
    runs = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), key.alias("row_key")).mapInArrow(
        _runs, "doc long, row_key long, place long, again boolean, span long")
    place = F.struct("doc", "row_key", "place")
    removed = (
        runs.withColumn("first", F.min(F.when(~F.col("again"), place)).over(Window.partitionBy("span")))
        .where(F.col("again") | (place != F.col("first")))
        .groupBy(F.col("row_key").alias("cut_key")).agg(F.collect_set("place").alias("removed"))
    )
    others = [c for c in docs.columns if c not in ("text", "n_removed_sentences")]
    rows = docs.select(F.struct(*[docs[c] for c in others]).alias("kept"), docs["text"], key.alias("row_key"))
    rows = rows.join(removed, F.col("row_key") == F.col("cut_key"), "left").select("kept", "text", "removed")
    schema = rows.select("kept", "text", F.lit(0).cast("long").alias("n_removed")).schema
    cleaned = rows.mapInArrow(_without, schema)
    return cleaned.select(
        *[F.col("text") if c == "text" else F.col("kept").getField(c).alias(c) for c in docs.columns if c != "n_removed_sentences"],
        F.col("n_removed").alias("n_removed_sentences"))
