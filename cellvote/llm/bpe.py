"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text, its encoding has exactly one last token.
Token t can end a prefix when the prefix before it ends in a token p such that
no merge would have joined bytes across the border of p and t. A table of last
tokens therefore holds the encoding of every prefix at once: appending bytes
only extends the table, and after an edit only the entries near it change.

Results equal those of the usual merge procedure on the same ranks.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the byte_bpe vocabularies are defined with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space followed by other characters, or the rest: the pattern never matches across these borders, so
# each chunk can be encoded (and remembered) alone. U+001C to U+001F are white space to ``re`` but not to ``regex``.
_CHUNKS = re.compile("[^\\S\x1c-\x1f]*[\\S\x1c-\x1f]+|[^\\S\x1c-\x1f]+")

# What a Python worker keeps between batches; it lives on when its task has ended.
REMEMBERED = 1_000_000  # chunks and pieces, about 200 MB, and twice as many pairs of tokens
REMEMBERED_BRIEFLY = 250_000  # in jobs that need the memory for other steps
REMEMBERED_LENGTH = 40  # longer chunks are rare and are encoded anew
GROUP_CHARS = 4_000_000  # texts encoded together


class Vocabulary:
    """Ranks of a byte-level BPE, with what the border test needs of each token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(pattern).findall
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self.merged = {t: r for t, r in ranks.items() if len(t) == 1 or self.parts(r)}
        self._starts = {t[:n] for t in self.merged for n in range(len(t) + 1)} | {b""}
        #: After some bytes, the state is their longest ending that starts a token. State 0 is the empty one.
        self.states: dict[bytes, int] = {b"": 0}
        self._reached = [b""]
        #: per state, the tokens that can end there and their lengths, longest first
        self.endings: list[list[tuple[int, int]]] = [[]]
        self.moves: dict[int, int] = {}
        #: whether two tokens stay apart, by left << 32 | right
        self.pairs: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self.remembered = REMEMBERED_BRIEFLY

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a .tiktoken rank file: a base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and for tokens no merge can reach."""
        if token not in self._parts:
            pieces = [bytes([b]) for b in self.tokens[token]]
            while len(pieces) > 2:
                merges = [(self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False))]
                rank, i = min(merges)
                if rank >= token:
                    break
                pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            self._parts[token] = (self.ranks[pieces[0]], self.ranks[pieces[1]]) if len(pieces) == 2 else None
        return self._parts[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at one edge (0 first, 1 last) while ``token`` is built: (bytes, rank from, rank until)."""
        spine = self._edges[side].get(token)
        if spine is None:
            spine, part, until = [], token, len(self.tokens)
            while len(self.tokens[part]) > 1:
                spine.append((self.tokens[part], part, until))
                part, until = self.parts(part)[side], part
            spine.append((self.tokens[part], -1, until))
            self._edges[side][token] = spine
        return spine

    def move(self, state: int, byte: int) -> int:
        """The state after one more byte; worked out once and kept in ``moves`` under state * 256 + byte."""
        reached = self._reached[state] + bytes([byte])
        while reached not in self._starts:
            reached = reached[1:]
        if reached not in self.states:
            self.states[reached] = len(self.states)
            self._reached.append(reached)
            ends = ((self.merged.get(reached[i:]), len(reached) - i) for i in range(len(reached)))
            self.endings.append([(token, size) for token, size in ends if token is not None])
        self.moves[state * 256 + byte] = self.states[reached]
        return self.states[reached]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` then ``right`` stay two tokens: no merge ever joins the edges that face each other.

        Merges are applied by rank, equal ones from the left, so at equal rank the left token grows first.
        """
        firsts, rank_of = self.edge(right, 0), self.ranks.get
        for a, a_from, a_until in self.edge(left, 1):
            for b, b_from, b_until in firsts:
                rank = rank_of(a + b)
                if rank is not None and rank < a_until and rank <= b_until and a_from < b_until and b_from < a_until:
                    return False
        return True

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, each match of the split pattern separately, without special tokens."""
        return np.frombuffer(self.encode_all([text])[0], dtype=np.int32).tolist()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit integers. New chunks are encoded first, all together."""
        chunks = [_CHUNKS.findall(t) for t in texts]
        distinct = set().union(*chunks)
        if len(self._known) > self.remembered:  # what these texts use is likely to come again
            self._known = {c: self._known[c] for c in distinct if c in self._known}
        known = self._known
        new = [c for c in distinct if c not in known]
        split = list(map(self.split, new))
        # A piece is a chunk that isn't split any further: words are often known from places without a comma behind them.
        pieces = {p: p.encode("utf-8", "replace") for p in chain.from_iterable(split) if p not in known}
        encoded = self._encode_pieces(set(pieces.values()))
        known.update((p, encoded[octets]) for p, octets in pieces.items())
        for chunk, parts in zip(new, split, strict=True):
            if len(parts) > 1:
                known[chunk] = b"".join(map(known.__getitem__, parts))
        ids = [b"".join(map(known.__getitem__, c)) for c in chunks]
        for chunk in chain(new, pieces):
            if len(chunk) > REMEMBERED_LENGTH:
                known.pop(chunk, None)
        return ids

    def _encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """Encodes many pieces with one prefix table: in sorted order, a piece keeps what it shares with the last."""
        out, table = {}, PrefixTable(self)
        for piece in sorted(pieces):
            whole = self.ranks.get(piece)
            if whole is None:
                shared, longest = 0, min(len(piece), len(table.data))
                while shared < longest and piece[shared] == table.data[shared]:
                    shared += 1
                table.truncate(shared)
                table.append(piece[shared:])
            out[piece] = array("i", table.tokens() if whole is None else (whole,)).tobytes()
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTable:
    """The unique last token of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last, self.states = vocabulary, b"", [], []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extends the piece; entries of earlier prefixes stay as they are."""
        self.data += data
        self._fill(len(self.data))

    def truncate(self, size: int) -> None:
        """Drops all but the first ``size`` bytes; what is left is encoded already."""
        self.data = self.data[:size]
        del self.last[size:], self.states[size:]

    def _fill(self, size: int) -> None:
        v, data, last, states = self.vocabulary, self.data, self.last, self.states
        moves, endings, pairs = v.moves.get, v.endings, v.pairs
        if len(pairs) > 2 * v.remembered:
            pairs.clear()
        state = states[-1] if states else 0
        for end in range(len(last), size):
            before, byte = state, data[end]
            state = moves(before * 256 + byte)
            if state is None:
                state = v.move(before, byte)
            for token, length in endings[state]:
                if length > end:
                    break
                left = last[end - length]
                fits = pairs.get(left << 32 | token)
                if fits is None:
                    fits = pairs[left << 32 | token] = v.fits(left, token)
                if fits:
                    break
            last.append(token)
            states.append(state)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replaces bytes start..end and returns how many entries were computed anew.

        Entries before the edit stay. Behind it, entries are taken over as soon
        as as many in a row as the longest token has bytes equal the old ones:
        all later ones depend on nothing else.
        """
        old, old_states, tail = self.last[end:], self.states[end:], self.data[end:]
        self.data, self.last, self.states = self.data[:start] + data + tail, self.last[:start], self.states[:start]
        border, same = start + len(data), 0
        while len(self.last) < len(self.data):
            self._fill(len(self.last) + 1)
            i = len(self.last) - 1 - border
            same = same + 1 if i >= 0 and self.last[-1] == old[i] else 0
            if same >= self.vocabulary.longest:
                computed = len(self.last) - start
                self.last += old[i + 1 :]
                self.states += old_states[i + 1 :]
                return computed
        return len(self.last) - start

    def tokens(self) -> list[int]:
        """The encoding of the whole piece, read backwards from its last token."""
        out, end = [], len(self.last)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python worker, with the chunks it remembers."""
    return Vocabulary.load(path)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of each token, by id."""
    return pa.array(_vocabulary(path).tokens, pa.large_binary())


def default_vocabulary() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _token_ids(texts: pa.Array, vocabulary: str, remembered: int = REMEMBERED) -> pa.Array:
    pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
    v, parts, group, size = _vocabulary(vocabulary), [], [], 0
    v.remembered = remembered
    for i, t in enumerate(texts):
        group.append(t.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS or i == len(texts) - 1:
            packed = v.encode_all(group)
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), dtype=np.int32)))
            group, size = [], 0
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "tokens", release: bool = False) -> DataFrame:
    """``docs`` with ``out``: the token ids (array<int>) of each whole text; null and empty texts give an empty array.

    ``vocabulary`` is the path of a rank file that every executor can read.
    Other columns are kept; an existing column named ``out`` is replaced. Python
    workers outlive their tasks, with the vocabulary and what they remember.
    ``release`` keeps less and frees it after each task, for jobs whose other steps need the memory.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _token_ids(texts, vocabulary)

    @F.arrow_udf("array<int>")
    def ids_then_release(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield _token_ids(texts, vocabulary, REMEMBERED_BRIEFLY)
        _vocabulary.cache_clear()
        pa.default_memory_pool().release_unused()

    return docs.withColumn(out, (ids_then_release if release else ids)(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """``docs`` with ``out``: the bytes (binary) that the ids in ``tokens`` stand for; null gives empty bytes."""

    @F.arrow_udf("binary")
    def octets(ids: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        # The chosen tokens' bytes lie behind each other in one buffer: a text is a range of it.
        sizes = np.asarray(ids.value_lengths().fill_null(0), dtype=np.int64)
        data = _token_bytes(vocabulary).take(ids.flatten())
        ends = np.frombuffer(data.buffers()[1], dtype=np.int64, count=len(data) + 1)[np.cumsum([0, *sizes])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data.buffers()[2]]).cast(pa.binary())

    return docs.withColumn(out, octets(F.col(tokens)))
