"""Pre-tokens of whole texts: the pieces that a byte-level tokenizer encodes one by one.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from runs of character classes instead of a regular expression: a text is
cut where the class changes, one space joins what follows it, and white space
before other text keeps its last character apart.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import cache

import numpy as np

from ledgerlens.llm.arrays import bytes_hasher

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_QUOTE = ord("'")


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each UTF-8 byte belongs to."""
    table = _classes()
    out = table[np.minimum(data, 127)]
    wide = np.flatnonzero(data >= 0xC0)
    lead = data[wide].astype(np.int64)
    extra = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x3F >> extra)
    for k in range(1, 4):
        has = extra >= k
        point[has] = (point[has] << 6) | (data[wide[has] + k] & 0x3F)
    kind = table[point]
    for k in range(4):
        has = extra >= k
        out[wide[has] + k] = kind[has]
    return out


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of a run of texts begin; each ends where the next begins."""
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    kind = byte_classes(data)
    edge = np.zeros(size + 4, bool)
    edge[offsets] = True
    runs = edge[:size].copy()
    runs[1:] |= kind[1:] != kind[:-1]
    starts = np.concatenate([runs, np.ones(4, bool)])
    # White space followed by other text of the same row.
    after = np.flatnonzero(runs & ~edge[:size] & (kind != SPACE))
    after = after[kind[after - 1] == SPACE]
    last = after - 1
    while len(tail := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[tail] -= 1
    starts[after[data[last] == 0x20]] = False
    starts[last] = True
    # A quote by itself before s, t, m, d, re, ve or ll takes these letters.
    quote = np.flatnonzero(starts[:size] & (data == _QUOTE))
    quote = quote[quote + 1 < size]
    quote = quote[runs[quote] & (kind[quote + 1] == LETTER) & ~edge[quote + 1]]
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = padded[quote + 1], padded[quote + 2]
    two = np.where(edge[quote + 2], 0, two)
    length = np.where(np.isin(one, [*b"stmd"]), 1, 0)
    for a, b in (b"re", b"ve", b"ll"):
        length[(one == a) & (two == b)] = 2
    quote, length = quote[length > 0], length[length > 0]
    starts[quote + 1] = False
    following = quote + 1 + length
    inside = following[following < size]
    starts[inside[(kind[inside] == LETTER)]] = True
    return np.flatnonzero(starts[:size])


def distinct_pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of one copy of each distinct pre-token, and for every pre-token its place among them."""
    starts = pretoken_starts(data, offsets)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    keys, first, place = np.unique(bytes_hasher(data).spans(starts, ends), return_index=True, return_inverse=True)
    return keys, starts[first], ends[first], place


def rank_file(folder: str | None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Read a file of tokens and merge ranks; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
