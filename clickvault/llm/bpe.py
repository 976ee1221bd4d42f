"""Byte-level byte-pair encoding and decoding of whole texts.

``encode`` gives the ids that the tiktoken library gives for the same rank file
and split pattern, without special tokens; ``decode`` gives the bytes back.

A text is cut into pieces by the split pattern and each piece is merged on its
own.  Within one Arrow batch every distinct piece is merged once: pieces are
sorted into buckets of similar length, each bucket is one padded matrix of ids,
and in every round each row merges its leftmost pair of lowest rank.  Ranks of
pairs come from a hash table held in two arrays, so a round is a few array
operations over the whole bucket; rows without a further merge leave the matrix.

Defined results: a NULL or empty text has no ids; empty and NULL id lists decode
to no bytes.  Input columns are kept; one named like the result is replaced.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space; no match of the split pattern runs from other characters into it.
_WHITE = r"\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

_NONE = np.int32(2**31 - 1)
_WIDEST = 128
_LONG_TEXT = 1 << 20
# Texts whose distinct pieces are merged together, and cells of one matrix; both bound memory.
_TEXTS = 500
_CELLS = 1 << 17


class PairRanks:
    """Hash table from a pair of token ids to the id of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int):
        self._size = np.int64(size + 1)
        keys = left.astype(np.int64) * self._size + right
        self._mask = np.int64((1 << (4 * len(keys) + 1).bit_length()) - 1)
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ids = np.full(self._mask + 1, _NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] == -1
            self._keys[slot[free]] = keys[free]
            here = self._keys[slot] == keys
            self._ids[slot[here]] = merged[here]
            keys, merged, slot = keys[~here], merged[~here], (slot[~here] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys * np.int64(0x1E3779B97F4A7C15)
        return (mixed ^ (mixed >> np.int64(29))) & self._mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, which is also its rank; a large number where there is none."""
        keys = left.astype(np.int64) * self._size + right
        slot = self._slot(keys)
        found = np.where(self._keys[slot] == keys, self._ids[slot], _NONE)
        rest = np.flatnonzero((self._keys[slot] != keys) & (self._keys[slot] != -1))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & self._mask
            at = self._keys[slot[rest]]
            hit = at == keys[rest]
            found[rest[hit]] = self._ids[slot[rest[hit]]]
            rest = rest[~hit & (at != -1)]
        return found


class BytePairEncoder:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.latest: tuple[pa.Array, pa.Array] | None = None
        self._pattern = regex.compile(pattern)
        self._pad = max(tokens) + 1
        in_order = [tokens.get(rank, b"") for rank in range(self._pad)]
        self._token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self._token_lengths = np.array(list(map(len, in_order)))
        self._token_starts = np.cumsum(self._token_lengths) - self._token_lengths
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.fromiter(
            (
                part
                for token, rank in self.ranks.items()
                for cut in range(1, len(token))
                if token[:cut] in self.ranks and token[cut:] in self.ranks
                for part in (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            ),
            np.int32,
        ).reshape(-1, 3)
        self._pairs = PairRanks(pairs[:, 0], pairs[:, 1], pairs[:, 2], self._pad)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per text and the ids of all texts in a row."""
        number = _numbering()
        chunks = [np.fromiter(map(number.__getitem__, _chunks(text or "")), np.int32) for text in texts]
        starts, lengths, ids = self._encode_chunks(list(number))
        order = np.concatenate([np.zeros(0, np.int32), *chunks])
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        return ends[np.cumsum([0, *map(len, chunks)])], ids[_runs(starts[order], lengths[order])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids in a row."""
        return self._token_bytes[_runs(self._token_starts[ids], self._token_lengths[ids])].tobytes()

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of the ids of each chunk, and the ids."""
        number = _numbering()
        pieces = list(map(self._pattern.findall, chunks))
        order = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(pieces)), np.int32)
        starts, lengths, ids = self._encode_pieces([p.encode() for p in number])
        ends = np.concatenate([[0], np.cumsum(lengths[order])])[np.cumsum([0, *map(len, pieces)])]
        return ends[:-1], np.diff(ends), ids[_runs(starts[order], lengths[order])]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of the ids of each piece, and the ids."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        starts, lengths = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        done = [whole[whole >= 0]]
        starts[whole >= 0] = np.arange(len(done[0]))
        reached = len(done[0])
        widths = np.where(whole >= 0, 0, -(-sizes // 4) * 4)
        for width in np.unique(widths[widths > 0]):
            members = np.flatnonzero(widths == width)
            for rows in np.array_split(members, -(-len(members) * width // _CELLS)):
                if width > _WIDEST:
                    merged = [self._merge_long(self._bytes[np.frombuffer(pieces[k], np.uint8)]) for k in rows]
                    lengths[rows] = list(map(len, merged))
                    done += merged
                else:
                    raw = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in rows), np.uint8)
                    matrix = self._bytes[raw].reshape(-1, width)
                    matrix[np.arange(width) >= sizes[rows, None]] = self._pad
                    matrix, lengths[rows] = self._merge_rows(matrix, sizes[rows])
                    done.append(matrix[np.arange(width) < lengths[rows, None]])
                starts[rows] = reached + np.cumsum(lengths[rows]) - lengths[rows]
                reached += lengths[rows].sum()
        return starts, lengths, np.concatenate(done)

    def _merge_rows(self, matrix: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of a padded matrix to the end; ids and their number per row."""
        done, sizes = matrix.copy(), lengths.copy()
        rows = np.arange(len(matrix))
        ranks = self._pairs.find(matrix[:, :-1].ravel(), matrix[:, 1:].ravel()).reshape(len(matrix), -1)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == _NONE
            if over.any():
                done[rows[over], : matrix.shape[1]] = matrix[over]
                rows, matrix, ranks, at, best = (x[~over] for x in (rows, matrix, ranks, at, best))
                if not len(rows):
                    break
            sizes[rows] -= 1
            each, width = np.arange(len(rows)), matrix.shape[1]
            matrix[each, at] = best
            # Close the gap behind the merge: later columns move one to the left.
            columns = np.arange(width - 1)
            matrix = np.take_along_axis(matrix, columns + (columns > at[:, None]), axis=1)
            columns = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for left in (at - 1, at):
                ok = (left >= 0) & (left < width - 2)
                ranks[each[ok], left[ok]] = self._pairs.find(matrix[each[ok], left[ok]], matrix[each[ok], left[ok] + 1])
            if width == 2:
                done[rows, :1] = matrix
                break
        return done, sizes

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one very long piece: all copies of its lowest pair per round.

        Equal to merging the copies from left to right, unless a merge makes a
        pair of lower rank; then only the leftmost copy is merged.
        """
        ranks = self._pairs.find(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == best)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]  # copies may overlap, as in "aaa"
            before, after = at[at > 0], at[at + 2 < len(ids)]
            left = np.where(np.isin(before - 2, at), best, ids[before - 1])
            made = np.concatenate(
                [self._pairs.find(left, np.full(len(left), best)), self._pairs.find(np.full(len(after), best), ids[after + 2])]
            )
            if (made < best).any():
                at = at[:1]
            ids[at] = best
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            new = at - np.arange(len(at))
            new = np.unique(np.concatenate([new - 1, new]))
            new = new[(new >= 0) & (new < len(ranks))]
            ranks[new] = self._pairs.find(ids[new], ids[new + 1])
        return ids


def _numbering() -> defaultdict:
    """Numbers for keys in the order in which they are first asked for."""
    return defaultdict(itertools.count().__next__)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs of the given starts and lengths, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _chunks(text: str):
    """White space with the word after it; the split pattern never matches across chunks."""
    if len(text) < _LONG_TEXT:
        return _CHUNK.findall(text)
    return (m.group() for m in _CHUNK.finditer(text))


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary."""
    return BytePairEncoder(rank_file, pattern)


def default_rank_file() -> str:
    """The 50k byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _shared(df: DataFrame, rank_file: str | None):
    """The rank file's bytes, sent to each executor once; a vocabulary has a fixed size of about a megabyte."""
    with open(rank_file or default_rank_file(), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(
    docs: DataFrame, rank_file: str | None = None, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array column ``ids``."""
    shared = _shared(docs, rank_file)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, pattern)
        # Where ``decode`` follows, Spark chains the two in one worker and asks for the same ids twice.
        if encoder.latest and encoder.latest[0].equals(texts):
            return encoder.latest[1]
        lists = [pa.array([], pa.list_(pa.int32()))]
        for first in range(0, len(texts), _TEXTS):
            offsets, flat = encoder.encode(texts[first : first + _TEXTS].to_pylist())
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32())))
        encoder.latest = (texts, pa.concat_arrays(lists))
        return encoder.latest[1]

    return docs.withColumn(ids, token_ids(F.col(f"`{text}`")))


def decode(docs: DataFrame, rank_file: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in column ``ids`` stand for as a binary column ``decoded``."""
    shared = _shared(docs, rank_file)

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, SPLIT_PATTERN)
        offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        return pa.array([encoder.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary())

    return docs.withColumn(decoded, token_bytes(F.col(f"`{ids}`")))
