"""Phrases whose words stand together more often than chance, counted with tries.

Only phrases that can be frequent are counted (a phrase is never more frequent
than its parts). Passes over the texts first add up the occurrences of phrases
that share a hash: a sum below the limit rules all of them out. What is left is
put into double-array tries over word numbers. Each task then moves the states of
all its text positions one word further at a time, counts the phrases at which
states arrive, and Spark adds up the tasks' counts.

Tasks hand on hashes, counts and phrases in sorted, compressed parts: one row per
hash or phrase would fill several times the disk of the texts.

The filter of frequent hashes has a fixed size and a trie about a fixed number of
phrases, so both can be broadcast for any amount of text. More phrases make more
tries, each with a pass of its own.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

LONGEST = 3  # words in a phrase
# A-Z are lower-cased, a tab separates words like a space, and these end a piece of text.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\x0b\x0c\r", string.ascii_lowercase.encode() + b" " + b"\n" * 9)
GROUP_BYTES = 4_000_000  # text handled at once
WAITING = 16_000_000  # hashes added up in a task before they are handed on
FILTER_BITS = 27
HASH_BITS = 21  # hashes are added up in parts that agree in all but these last bits of 32
COUNT_BITS = 12  # the same for a trie's phrases
WAITING_BYTES = 64_000_000  # phrases gathered in a task before they are handed on
PHRASE_PARTS = 1024  # of each language
TRIE_PHRASES = 1_000_000
RANKED_PARTS = 64  # of each language


@dataclass
class Words:
    """The words of some texts of one language."""

    lang: str
    numbers: np.ndarray  # per position, the word's place in ``distinct``
    distinct: pa.Array
    room: np.ndarray  # per position, how many words from there on stand in one piece of text, LONGEST at most

    def hashes(self) -> list[np.ndarray]:
        """Per phrase length, the hash of the phrase that starts at each position; cut to where such a phrase fits at all."""
        seed = xxhash.xxh64_intdigest(self.lang)
        each = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.distinct.to_pylist()), np.uint64, len(self.distinct))
        found = [each[self.numbers]]
        for size in range(1, LONGEST):
            mixed = found[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + found[0][size:]
            found.append((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
        return found


def _words(lang: str, texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n" + b"\n".join(texts).translate(PLAIN) + b"\n", dtype=np.uint8)
    ends_piece = data == 10
    letter = ~(ends_piece | (data == 32))
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    sizes = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1 - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
    coded = words.dictionary_encode()
    piece = np.cumsum(ends_piece, dtype=np.int32)[starts]
    room = np.ones(len(starts), dtype=np.int8)
    for size in range(1, LONGEST):
        room[: -size or None][piece[size:] == piece[:-size]] = size + 1
    return Words(lang, coded.indices.to_numpy(), coded.dictionary, room)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of (lang, text) rows, some megabytes of one language at a time."""
    for batch in batches:
        texts: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            texts[lang].append(text.as_py())
            sizes[lang] += len(texts[lang][-1])
            if sizes[lang] > GROUP_BYTES:
                yield _words(lang, texts.pop(lang))
                del sizes[lang]
        for lang, rest in texts.items():
            yield _words(lang, rest)


def _passes(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _fitting(words: Words, frequent: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the phrases of ``size`` words whose shorter parts all pass the filter."""
    hashes = words.hashes()
    at = np.flatnonzero(words.room >= size)
    if size > 1 and frequent is not None:
        part = _passes(hashes[size - 2], frequent)
        at = at[part[at] & part[at + 1]]
    return at, hashes[size - 1][at]


def _packed(numbers: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Ascending numbers below 2^32 and their counts, as compressed parts that agree in all but the last ``bits`` bits."""
    starts = np.flatnonzero(np.diff((numbers >> bits).astype(np.int64), prepend=-1))
    steps = np.diff(numbers, prepend=0)
    steps[starts] = numbers[starts] & ((1 << bits) - 1)
    # The first bytes of all values, then the second ones and so on: most are zeros.
    octets = np.stack([steps, counts]).astype("<u4").view(np.uint8).reshape(2, -1, 4)
    sizes = np.diff(starts, append=len(numbers))
    data = [pa.compress(octets[:, i : i + n].transpose(0, 2, 1).tobytes(), "zstd", asbytes=True) for i, n in zip(starts, sizes, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array((numbers[starts] >> bits).astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(data, pa.binary())], ["part", "size", "data"])


PACKED = "part int, size int, data binary"


def _summed(packed: DataFrame, bits: int, least: int, use: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``use`` makes of each part, the last ``bits`` bits of its numbers that reach ``least`` in all tasks together, and their sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << bits, dtype=np.int64)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, found in groupby(rows, lambda row: row[0]):
            met = []
            for _, size, data in found:
                octets = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), dtype=np.uint8).reshape(2, 4, size)
                steps, counts = np.ascontiguousarray(octets.transpose(0, 2, 1)).view("<u4")[:, :, 0]
                met.append(np.cumsum(steps))
                sums[met[-1]] += counts
            numbers = np.concatenate(met)
            often = np.unique(numbers[sums[numbers] >= least])
            yield use(part, often, sums[often])
            sums[numbers] = 0

    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(add, schema)


def _frequent_hashes(texts: DataFrame, sizes: tuple[int, ...], least: int, known: np.ndarray | None = None) -> np.ndarray:
    """The filter of hashes that phrases of these sizes reach ``least`` times together, added to ``known``."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return _packed(hashes, n, HASH_BITS)

        for words in _groups(batches):
            waiting += [(_fitting(words, shared.value, size)[1] >> np.uint64(32)).astype(np.uint32) for size in sizes]
            if sum(map(len, waiting)) > WAITING:
                yield counted()
        if waiting:
            yield counted()

    unused = 32 - FILTER_BITS

    def passing(part: int, hashes: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        slots = np.zeros(1 << HASH_BITS - unused, dtype=bool)
        slots[hashes >> unused] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(slots, bitorder="little").tobytes()])], ["part", "bits"])

    frequent = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8) if known is None else known.copy()
    for row in _summed(texts.mapInArrow(count, PACKED), HASH_BITS, least, passing, "part int, bits binary").toLocalIterator():  # 2,048 rows of 8 KB
        bits = np.frombuffer(row["bits"], dtype=np.uint8)
        frequent[row["part"] * len(bits) :][: len(bits)] |= bits
    shared.unpersist()
    return frequent


def _listed(lang: str, part: int, phrases: list[bytes]) -> tuple[str, int, int, int, bytes]:
    """A row of phrases, which hold no line ends."""
    lines = b"\n".join(phrases)
    return lang, part, len(phrases), len(lines), pa.compress(lines, "zstd", asbytes=True)


def _phrases(length: int, data: bytes) -> list[bytes]:
    return pa.decompress(data, length, "zstd", asbytes=True).split(b"\n")


LISTED = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("n", pa.int64()), ("length", pa.int64()), ("data", pa.binary())])


def _candidates(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Every phrase that passes the filter with all its parts, once, in rows of many (see ``_listed``)."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = "lang string, part int, n bigint, length bigint, data binary"

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(LISTED.names, row, strict=True)) for row in rows], LISTED)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = defaultdict(list)

        def found() -> Iterator[pa.RecordBatch]:
            for lang, arrays in waiting.items():
                phrases = pa.concat_arrays(arrays).unique()
                phrases = phrases.take(pc.array_sort_indices(phrases)).to_pylist()  # neighbours have much in common
                parts = defaultdict(list)
                for phrase in phrases:
                    parts[zlib.crc32(phrase) % PHRASE_PARTS].append(phrase)
                yield batch([_listed(lang, part, some) for part, some in parts.items()])
            waiting.clear()

        for words in _groups(batches):
            for size in range(1, LONGEST + 1):
                at, hashes = _fitting(words, shared.value, size)
                at = at[_passes(hashes, shared.value)]
                parts = [words.distinct.take(pa.array(words.numbers[at + i])) for i in range(size)]
                phrases = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                waiting[words.lang].append(phrases.unique())
            if sum(a.nbytes for arrays in waiting.values() for a in arrays) > WAITING_BYTES:
                yield from found()
        yield from found()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for (lang, part), same in groupby(rows, lambda row: row[:2]):
            phrases: set[bytes] = set()
            for row in same:
                phrases.update(_phrases(*row[3:]))
            yield batch([_listed(lang, part, sorted(phrases))])

    return texts.mapInArrow(find, schema).repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(merge, schema)


class Trie:
    """A double-array trie over word numbers: from state s, word w leads to base[s] + w if check there is s."""

    def __init__(self, paths: np.ndarray, words: int):
        """``paths`` has one sequence of word numbers below ``words`` per row, filled up with -1; no row occurs twice."""
        # Nodes are numbered level by level, 0 the first; edge i leads to node i + 1.
        nodes, parents, by = np.zeros(len(paths), dtype=np.int64), [], []
        for column in paths.T:
            longer = np.flatnonzero(column >= 0)
            edges, which = np.unique(nodes[longer] * words + column[longer], return_inverse=True)
            nodes[longer] = which + 1 + sum(map(len, parents))
            parents.append(edges // words)
            by.append(edges % words)
        parent, word = np.concatenate(parents), np.concatenate(by)
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        many = np.diff(first, append=len(parent))

        size, taken = 4 * len(parent) + 16, np.zeros(4 * len(parent) + 16 + words, dtype=bool)
        taken[0] = True
        base, rng = np.zeros(len(parent) + 1, dtype=np.int64), np.random.default_rng(0)
        # Nodes with many children come first, while the arrays are almost empty. Random places soon fit.
        for i in np.argsort(-many, kind="stable")[: np.count_nonzero(many > 1)]:
            after, rounds = word[first[i] : first[i] + many[i]], 0
            while True:
                tried = rng.integers(0, size, max(4, min(10_000, 100_000 // many[i])) if rounds else 4)
                fits = ~taken[tried[:, None] + after].any(axis=1)
                if fits.any():
                    break
                rounds += 1
                if rounds % 50 == 0:
                    size, taken = size + words, np.concatenate([taken, np.zeros(words, dtype=bool)])
            base[parent[first[i]]] = tried[fits.argmax()]
            taken[base[parent[first[i]]] + after] = True
        alone = first[many == 1]
        base[parent[alone]] = np.flatnonzero(~taken)[: len(alone)] - word[alone]

        state = np.concatenate([[0], base[parent] + word])
        self.base, self.check, self.ends = (np.full(len(taken), fill, dtype=np.int32) for fill in (0, -1, -1))
        self.base[state], self.check[state[1:]], self.ends[state[nodes]] = base, state[parent], np.arange(len(paths))

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which, states): the states that one word each (-1: unknown) leads on, and where to."""
        after = self.base[states] + words
        which = np.flatnonzero((words >= 0) & (after >= 0) & (after < len(self.check)))
        which = which[self.check[after[which]] == states[which]]
        return which, after[which]


def _counts(texts: DataFrame, phrases: pa.Table, least: int) -> DataFrame:
    """(lang, phrase, n) for those of the phrases (lang, phrase) that occur ``least`` times."""
    split = pc.split_pattern(phrases["phrase"], b" ").combine_chunks()
    langs, words = phrases["lang"].unique(), split.flatten().dictionary_encode()
    paths = np.full((len(phrases), 1 + LONGEST), -1, dtype=np.int32)
    paths[:, 0] = pc.index_in(phrases["lang"], langs).to_numpy()  # a phrase's path starts with its language
    paths[:, 1:][np.arange(LONGEST) < pc.list_value_length(split).to_numpy()[:, None]] = words.indices.to_numpy()
    known = words.dictionary.cast(pa.large_binary())
    del split, words
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((Trie(paths, max(len(known), len(langs))), known, langs.to_pylist(), len(phrases)))
    names = context.broadcast(phrases)
    del paths, known, phrases

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, langs, n = shared.value
        counts = np.zeros(n, dtype=np.int64)
        for found in _groups(batches):
            if found.lang not in langs or not len(found.numbers):
                continue
            words = pc.index_in(found.distinct, known).fill_null(-1).to_numpy()[found.numbers]
            at = np.arange(len(words))
            states = np.repeat(trie.step(np.zeros(1, dtype=np.int64), np.array([langs.index(found.lang)]))[1], len(at))
            for size in range(1, LONGEST + 1):
                fits = found.room[at] >= size
                at, states = at[fits], states[fits]
                which, states = trie.step(states, words[at + size - 1])
                at, ends = at[which], trie.ends[states]
                counts += np.bincount(ends[ends >= 0], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield _packed(seen.astype(np.uint32), counts[seen], COUNT_BITS)

    def name(part: int, often: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        rows = names.value.take(pa.array(often.astype(np.int64) + (part << COUNT_BITS))).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [rows["lang"].combine_chunks(), rows["phrase"].combine_chunks(), pa.array(sums)], ["lang", "phrase", "n"])

    counted = materialize(_summed(texts.mapInArrow(run, PACKED), COUNT_BITS, least, name, "lang string, phrase binary, n bigint"))
    shared.unpersist()
    names.unpersist()
    return counted


def count_phrases(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang", trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """(lang, phrase, size, n) for every phrase of one to three words that occurs at least ``least`` times in its language.

    Words are separated by spaces and tabs, and phrases don't reach across line
    ends or any of ``.,;:!?``. All occurrences count, overlapping ones too. A null
    language is ``und``; null and empty texts hold no phrases. A trie holds about
    ``trie_phrases`` phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    frequent = _frequent_hashes(texts, (1, 2), least)
    frequent = _frequent_hashes(texts, (3,), least, frequent)
    listed = materialize(_candidates(texts, frequent))
    tries = -(-(listed.agg(F.sum("n")).first()[0] or 0) // trie_phrases)
    counted = texts.sparkSession.createDataFrame([], "lang string, phrase binary, n bigint")
    for trie in range(tries):
        rows = listed.where(F.pmod(F.xxhash64("lang", "part"), F.lit(tries)) == trie).toArrow()
        found = [pa.array(_phrases(length.as_py(), data.as_py()), pa.binary()) for length, data in zip(rows["length"], rows["data"], strict=True)]
        if found:
            langs = rows["lang"].combine_chunks().take(pa.array(np.repeat(np.arange(len(rows)), rows["n"].to_numpy())))
            counted = counted.unionByName(_counts(texts, pa.table({"lang": langs, "phrase": pa.concat_arrays(found)}), least))
    phrase = F.col("phrase").cast("string")
    return counted.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), "n")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, within: float = 0.5, text: str = "text", lang: str = "lang",
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and
    ``r`` times; its score is a * a / (l * r) in whole millionths, by the cut that
    gives the lowest, the first of equal ones. Phrases go that are part of a longer
    one at least ``within`` as frequent. n counts the language's words.
    """
    counted = count_phrases(docs, least, text, lang, trie_phrases)
    part = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    heads = part.withColumnsRenamed({"part": "head", "part_n": "l"})
    tails = part.withColumnsRenamed({"part": "tail", "part_n": "r"})
    # Decimals hold these products exactly where 64 bits can't.
    score = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("m"))

    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.lit(within) * F.col("a")))
    order = [F.desc("m.score"), F.desc("a"), "phrase"]
    ranked = kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for part in (["lang", "_part"], ["lang"]):  # the first of each part, then of these: no task gets a whole language
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= top)
    totals = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.regexp_count(
        F.col(text), F.lit(r"[^ \t.,;:!?\n-\r]+")).alias("words")).groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "m.l", "m.r", "n", "m.score")
