"""Byte-level byte-pair encoding and decoding with a given rank table.

A text is split by a pattern, and each piece is encoded alone: neighbouring byte strings merge in
the order of their joint rank, leftmost first. Texts repeat words and words repeat pieces, so of
many texts together each different word is split once and each different piece is merged once.
Pieces of like length merge side by side, one pair of each at a time. The next pair of a piece is
the least of its blocks' least pairs, and a merge changes at most three blocks, so a piece of n
bytes costs O(n sqrt n) however long it is.

Null texts count as empty and give no tokens. Tokens of a text decode to exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern published with the rank files; \s is the Unicode property White_Space there.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPACE = 0x20
# Bytes that white space starts with. Other characters may start with the last four as well.
BLANK_STARTS = np.isin(np.arange(256), [*range(0x09, 0x0E), SPACE, 0xC2, 0xE1, 0xE2, 0xE3])
# Bytes that merge side by side.
MERGED_BYTES = 1 << 18
# Above every rank.
NO_PAIR = 1 << 31
# Bytes of the texts encoded together; a longer text is encoded alone.
TEXT_BYTES = 1 << 24


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class Ranks:
    """A rank table, and the joint rank of every pair of tokens that may merge."""

    def __init__(self, lines: bytes):
        self.of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = pa.array(sorted(self.of, key=self.of.get), pa.binary())
        if sorted(self.of.values()) != list(range(len(self.of))):
            raise ValueError("ranks must be the numbers from 0 on, each of them once")
        pairs = {
            left << 32 | right: rank
            for token, rank in self.of.items()
            for cut in range(1, len(token))
            if (left := self.of.get(token[:cut])) is not None and (right := self.of.get(token[cut:])) is not None
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joint = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.byte = np.array([self.of[bytes([b])] for b in range(256)], np.int64)
        self.joint_bytes = self.join(self.byte[:, None], self.byte)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's union, NO_PAIR where the table lacks it or a side is missing (below 0)."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.joint[at], NO_PAIR)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, none of them null, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _cut(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring ``bounds``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def _lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids.astype(np.int32)))


def _strung(lists: pa.Array, index: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists that ``index`` names, those between neighbouring ``bounds`` joined into one."""
    taken = lists.take(index)
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(bounds)), taken.values)


def _spaced_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a space and its word start at each byte of texts with these ``bounds``, and at their end."""
    found = np.append((data[:-1] == SPACE) & ~BLANK_STARTS[data[1:]], [False, False])
    found[bounds[1:][np.diff(bounds) > 0] - 1] = False
    return found


def merge_pieces(pieces: pa.Array, ranks: Ranks) -> pa.Array:
    """The list of token ids of each piece; pieces must not be empty."""
    data, bounds = _bytes_of(pieces)
    whole = pc.index_in(pieces.cast(pa.binary()), value_set=ranks.tokens)
    # A piece that is a token is never split.
    tokens = np.flatnonzero(whole.is_valid())
    order, found = [tokens], [_lists(whole.drop_null().to_numpy(), np.ones(len(tokens), np.int64))]
    others = np.flatnonzero(whole.is_null())
    length = np.diff(bounds)
    exponent = np.ceil(np.log2(length[others])).astype(int)
    for k in np.unique(exponent).tolist():
        members = others[exponent == k]
        step = max(1, MERGED_BYTES >> k)
        for at in range(0, len(members), step):
            part = members[at : at + step]
            order.append(part)
            found.append(_merge_alike(data, bounds[part], length[part], k, ranks))
    return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))


def _merge_alike(data: np.ndarray, start: np.ndarray, length: np.ndarray, exponent: int, ranks: Ranks) -> pa.Array:
    """The token ids of pieces of up to ``2**exponent`` bytes of ``data``. All arrays have a column per piece."""
    n, width, block = len(start), 1 << exponent, 1 << (exponent + 1) // 2
    place = np.arange(width)[:, None]
    raw = data[np.minimum(start + place, len(data) - 1)]
    # token[i]: id of the token that starts at byte i, -1 where none does; a spare row stands for the end.
    token = np.full((width + 1, n), -1, np.int64)
    token[:-1] = np.where(place < length, ranks.byte[raw], -1)
    after = np.tile(np.minimum(np.arange(1, width + 2), width)[:, None], n)
    before = np.tile(np.arange(-1, width)[:, None], n)
    # A pair's key is rank * width + position, so the smallest is the leftmost pair of the lowest rank.
    key = np.full((width, n), NO_PAIR * width, np.int64)
    key[:-1] = np.where(place[1:] < length, ranks.joint_bytes[raw[:-1], raw[1:]], NO_PAIR) * width + place[:-1]
    least = key.reshape(-1, block, n).min(1)
    inside = np.arange(block)[:, None]
    while len(row := np.flatnonzero((best := least.min(0)) < NO_PAIR * width)):
        rank, i = np.divmod(best[row], width)
        gone = after[i, row]
        follower = after[gone, row]
        token[i, row], token[gone, row] = rank, -1
        after[i, row], before[follower, row] = follower, i
        leader = before[i, row]
        first = leader < 0
        leader = np.where(first, i, leader)
        key[gone, row] = NO_PAIR * width
        key[leader, row] = ranks.join(token[leader, row], rank) * width + leader
        key[i, row] = ranks.join(rank, token[follower, row]) * width + i
        for changed in (gone // block, i // block, leader // block):
            least[changed, row] = key[changed * block + inside, row].min(0)
    kept = token.T >= 0
    return _lists(token.T[kept], kept.sum(1))


class Codec:
    """Encodes and decodes many texts at once."""

    def __init__(self, lines: bytes):
        self.ranks = Ranks(lines)
        self.pieces = regex.compile(PIECES).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of token ids of each text; none is null."""
        data, bounds = _bytes_of(texts)
        if not len(data):
            return _lists(np.empty(0), np.zeros(len(texts)))
        # No piece runs across the start of a space before a word, so words encode alone.
        starts = _spaced_words(data, bounds)
        starts[bounds] = True
        cuts = np.flatnonzero(starts)
        words = _cut(data, cuts).dictionary_encode()
        return _strung(self._encode_words(words.dictionary), words.indices, np.searchsorted(cuts, bounds))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = _bytes_of(words)
        # What a text starts with may lack the space that parts it from the word before.
        alone = np.union1d(bounds[~_spaced_words(data, bounds)[bounds]], 0).tolist()
        joined = data.tobytes()
        pieces = pa.array([p for a, b in pairwise(alone) for p in self.pieces(joined[a:b].decode())], pa.large_string())
        found = pieces.dictionary_encode()
        return _strung(merge_pieces(found.dictionary, self.ranks), found.indices, np.searchsorted(_bytes_of(pieces)[1], bounds))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for; null gives none."""
        data, bounds = _bytes_of(self.ranks.tokens.take(lists.flatten()))
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return _cut(data, bounds[np.append(0, np.cumsum(counts, dtype=np.int64))]).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


def _rank_lines(folder: str | None) -> bytes:
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts, null as empty, in parts of about ``TEXT_BYTES``."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[first:last]


def encode(text: Column, folder: str | None = None) -> Column:
    """The token ids (array of int) of a string column; null gives an empty array.

    ``folder`` holds the rank file and defaults to ``TOKENIZER_DIR``. The file (under 1 MB) is read
    where the job is built and travels with it, so executors need no copy.
    """
    lines = _rank_lines(folder)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = _codec(lines)
        return pa.concat_arrays([codec.encode(part) for part in _in_parts(texts)])

    return token_ids(text)


def decode(ids: Column, folder: str | None = None) -> Column:
    """The bytes (binary) that an array of token ids stands for; null gives no bytes."""
    lines = _rank_lines(folder)

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return _codec(lines).decode(lists)

    return decoded(ids)


def round_trip(text: Column, folder: str | None = None) -> Column:
    """``(ids, bytes)`` of a string column: its token ids as ``encode`` gives them, and what they decode to.

    For jobs that need both: Spark would encode a text again for each use of ``encode``.
    """
    lines = _rank_lines(folder)

    @F.arrow_udf("ids array<int>, bytes binary")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(lines)
        ids = [codec.encode(part) for part in _in_parts(texts)]
        back = [codec.decode(part) for part in ids]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(back)], ["ids", "bytes"])

    return both(text)
