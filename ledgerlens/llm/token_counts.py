"""Token counts of whole texts under a unigram model of a given vocabulary.

A text's pre-tokens are cut into the vocabulary's tokens with the highest total
score. The distinct pre-tokens of a batch are walked in sorted order, that is,
depth first through their trie: the best score and count of a shared prefix are
computed once and reused by everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.arrays import text_runs
from ledgerlens.llm.pretokens import distinct_pretokens


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: the token of rank r is as likely as 1 / (r + 1).

    Rank files order tokens by how early they were merged, which follows their
    frequency; single bytes rank first, so every text can be cut.
    """
    total = log(sum(1 / (r + 1) for r in ranks.values()))
    return {token: -log(rank + 1) - total for token, rank in ranks.items()}


def best_counts(pieces: list[bytes], scores: dict[bytes, float]) -> list[int]:
    """Tokens in the best cut of each piece; ``pieces`` are distinct and sorted."""
    longest = max(map(len, scores))
    best, counts, previous, out = [0.0], [0], b"", []
    for piece in pieces:
        depth, shared = 0, min(len(piece), len(previous))
        if piece[:shared] == previous[:shared]:
            depth = shared
        else:
            while piece[depth] == previous[depth]:
                depth += 1
        del best[depth + 1 :], counts[depth + 1 :]
        for end in range(depth + 1, len(piece) + 1):
            top, number = -float("inf"), 0
            for start in range(max(0, end - longest), end):
                score = scores.get(piece[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, counts[start] + 1
            best.append(top)
            counts.append(number)
        out.append(counts[-1])
        previous = piece
    return out


def count_tokens(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """Number of tokens in every document.

    ``scores`` holds log-probabilities of tokens and must cover all single
    bytes. Returns ``doc_id``, ``n_bytes``, ``n_pretokens`` and ``n_tokens``. A
    null or empty text has none; of equal scores the cut with the longest last
    token counts; repeated rows give repeated results; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    schema = "doc_id long, n_bytes long, n_pretokens long, n_tokens long"

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            runs, pieces = [], {}
            for _, data, offsets in text_runs(part.column(1)):
                keys, starts, ends, place = distinct_pretokens(data, offsets)
                for key, start, end in zip(keys.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    if key not in pieces:
                        pieces[key] = data[start:end].tobytes()
                runs.append((keys, np.diff(offsets), np.searchsorted(np.cumsum((ends - starts)[place]), offsets, "right"), place))
            in_order = sorted(pieces.items(), key=lambda item: item[1])
            counts = dict(zip([k for k, _ in in_order], best_counts([p for _, p in in_order], shared.value), strict=True))
            sizes, pretokens, tokens = [], [], []
            for keys, size, cuts, place in runs:
                running = np.append(0, np.cumsum(np.array([counts[k] for k in keys.tolist()], np.int64)[place]))
                cuts[0] = 0
                sizes.append(size)
                pretokens.append(np.diff(cuts))
                tokens.append(np.diff(running[cuts]))
            if runs:
                columns = (pa.array(np.concatenate(x).astype(np.int64)) for x in (sizes, pretokens, tokens))
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_bytes", "n_pretokens", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(batches, schema)
