"""Byte-level BPE encoding and decoding of whole texts.

The distinct pre-tokens of a batch are laid end to end in one linked list and
merged together. A queue with one bucket per merge rank holds list positions; a
two-level bitmap finds the lowest rank in use, and positions whose pair has
changed since are skipped when their bucket comes up. The work per merge does
not depend on the length of a pre-token, so very long ones cost no more per byte.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.arrays import text_runs
from ledgerlens.llm.pretokens import distinct_pretokens

#: Bytes of encoded pre-tokens that a task remembers between batches, and what each one takes besides its ids.
REMEMBERED_BYTES = 64_000_000
PIECE_BYTES = 250
_WORD = 256


class RankQueue:
    """Buckets of positions by merge rank; the lowest rank in use comes first."""

    def __init__(self, size: int, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Ranks lie below ``size``. The given positions stay in one array, cut where the rank changes."""
        self.buckets: defaultdict[int, list[int]] = defaultdict(list)
        self.low = [0] * (size // _WORD + 1)
        self.high = 0
        order = np.argsort(ranks, kind="stable")
        used, starts = np.unique(ranks[order], return_index=True)
        self.first = dict(zip(used.tolist(), np.split(positions[order], starts[1:]), strict=True)) if len(used) else {}
        for rank in self.first:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        self.low[rank // _WORD] |= 1 << rank % _WORD
        self.high |= 1 << rank // _WORD

    def push(self, ranks: list[int], positions: list[int]) -> None:
        for rank, position in zip(ranks, positions, strict=True):
            bucket = self.buckets[rank]
            if not bucket:
                self._mark(rank)
            bucket.append(position)

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.high:
            return None
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.high &= self.high - 1
        first, later = self.first.pop(rank, None), self.buckets.pop(rank, None)
        if first is None:
            return rank, np.array(later)
        return rank, first if later is None else np.append(first, later)


class Vocabulary:
    """Tokens by merge rank, with the merges they allow."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        merges: dict[int, int] = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Merging a token may allow a merge of lower rank, which must then come before others of its own rank.
        lowest = np.full(self.size, self.size)
        np.minimum.at(lowest, self.pairs // self.size, self.merged)
        np.minimum.at(lowest, self.pairs % self.size, self.merged)
        self.one_by_one = lowest < np.arange(self.size)

    @cached_property
    def decimals(self) -> list[str]:
        return [str(i) for i in range(self.size)]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1; a symbol of -1 ends a pre-token."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], np.int32(-1))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of each pre-token in ``data``."""
        end = len(data)
        symbol = np.append(self.of_byte[data], np.int32(-1))
        after = np.arange(1, end + 2, dtype=np.int32)
        first = offsets[:-1]
        after[offsets[1:] - 1] = end
        after[end] = end
        before = np.arange(-1, end, dtype=np.int32)
        before[first] = end
        before[end:] = end
        rank = np.append(self.pair_ranks(symbol[:-1], symbol[after[:-1]]), np.int32(-1))
        ready = np.flatnonzero(rank >= 0)
        queue = RankQueue(self.size, rank[ready], ready)
        while popped := queue.pop():
            current, positions = popped
            at = np.unique(positions)
            at = at[rank[at] == current]
            if len(at) > 1:
                if self.one_by_one[current]:
                    _, leading = np.unique(np.searchsorted(offsets, at, "right"), return_index=True)
                    later = np.delete(at, leading)
                    queue.push([current] * len(later), later.tolist())
                    at = at[leading]
                else:  # in a run such as aaaa every other pair merges
                    linked = np.append(False, after[at[:-1]] == at[1:])
                    step = np.arange(len(at))
                    at = at[(step - np.maximum.accumulate(np.where(linked, 0, step))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone], rank[gone] = current, -1, -1
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([at, before[at]])
            touched = touched[touched < end]
            now = self.pair_ranks(symbol[touched], symbol[after[touched]])
            rank[touched] = now
            more = now >= 0
            queue.push(now[more].tolist(), touched[more].tolist())
        kept = np.flatnonzero(symbol[:-1] >= 0)
        return np.split(symbol[kept], np.searchsorted(kept, offsets[1:-1])) if len(first) else []

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


class Run(NamedTuple):
    """Encoded rows of a text column: row i holds the pieces that ``place[cuts[i]:cuts[i + 1]]`` names."""

    first_row: int
    pieces: list[np.ndarray]
    place: np.ndarray
    cuts: np.ndarray


class Encoder:
    """Encodes text columns; remembers pre-tokens that it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[int, np.ndarray] = {}
        self.held = 0

    def runs(self, column: pa.Array) -> Iterator[Run]:
        """The token ids of a text column in runs of rows; a null gives none."""
        runs, unknown = [], {}
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        for row, data, offsets in text_runs(column):
            keys, starts, ends, place = distinct_pretokens(data, offsets)
            listed = keys.tolist()
            for key, start, end in zip(listed, starts.tolist(), ends.tolist(), strict=True):
                if key not in self.known and key not in unknown:
                    unknown[key] = data[start:end].tobytes()
            reached = np.cumsum((ends - starts)[place]) if len(place) else np.zeros(0, np.int64)
            runs.append((row, keys, place.astype(np.int32), np.searchsorted(reached, offsets, "right")))
        if unknown:
            ends = np.cumsum([0, *map(len, unknown.values())])
            encoded = self.vocabulary.encode(np.frombuffer(b"".join(unknown.values()), np.uint8), ends)
            self.known.update(zip(unknown, encoded, strict=True))
            self.held += 8 * int(ends[-1]) + PIECE_BYTES * len(unknown)
        for row, keys, place, cuts in runs:
            yield Run(row, [self.known[k] for k in keys.tolist()], place, cuts)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``ranks`` maps the bytes of each token to its merge rank. Returns ``doc_id``,
    ``ids`` (the token ids) and ``decoded`` (the bytes that they stand for, equal
    to the text's). A null or empty text has no ids; repeated rows are encoded
    like any others; further columns are ignored.
    """
    def columns(run: Run, vocabulary: Vocabulary) -> list[pa.Array]:
        widths = np.array([len(p) for p in run.pieces], np.int64)
        held = widths[run.place]
        reached = np.append(0, np.cumsum(held))
        # Where each id of the run stands among the ids of its distinct pieces.
        source = np.repeat((np.cumsum(widths) - widths)[run.place] - reached[:-1], held) + np.arange(reached[-1])
        ids = np.concatenate(run.pieces)[source] if run.pieces else source
        texts = [vocabulary.decode(p.tolist()) for p in run.pieces]
        return [pa.ListArray.from_arrays(pa.array(reached[run.cuts], pa.int32()), pa.array(ids.astype(np.int64))),
                pa.array([b"".join(x) for x in _row_pieces(run, texts)], pa.binary())]

    return _encoded(docs, ranks, "doc_id long, ids array<long>, decoded binary", columns)


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Like :func:`encode_documents`, with the number of ids and hashes of ids and bytes in their place.

    ``ids_sha256`` is taken of the decimal ids joined by single spaces.
    """
    def columns(run: Run, vocabulary: Vocabulary) -> list[pa.Array]:
        widths = np.array([len(p) for p in run.pieces], np.int64)
        counts = np.append(0, np.cumsum(widths[run.place]))[run.cuts]
        ids = [p.tolist() for p in run.pieces]
        decimals = [" ".join([vocabulary.decimals[i] for i in x]) for x in ids]
        texts = [vocabulary.decode(x) for x in ids]
        return [pa.array(np.diff(counts)),
                pa.array([hashlib.sha256(" ".join(x).encode()).hexdigest() for x in _row_pieces(run, decimals)], pa.string()),
                pa.array([hashlib.sha256(b"".join(x)).hexdigest() for x in _row_pieces(run, texts)], pa.string())]

    return _encoded(docs, ranks, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def _row_pieces(run: Run, values: list) -> Iterator[list]:
    """For each row, the values of its pieces in order."""
    for start, end in zip(run.cuts[:-1].tolist(), run.cuts[1:].tolist(), strict=True):
        yield [values[i] for i in run.place[start:end].tolist()]


def _encoded(docs: DataFrame, ranks: dict[bytes, int], schema: str, columns: Callable[[Run, Vocabulary], list[pa.Array]]) -> DataFrame:
    """Apply ``columns`` to each run of encoded texts; the vocabulary travels as a broadcast of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = Encoder(vocabulary)
        for part in parts:
            for run in encoder.runs(part.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(run.first_row, len(run.cuts) - 1), *columns(run, vocabulary)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(batches, schema)
