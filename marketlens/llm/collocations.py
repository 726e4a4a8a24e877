"""Phrases whose words occur together far more often than apart.

Phrases grow by one word at a time. A phrase can only be frequent when the
phrase without its last word and the one without its first word are, so a trie
of the frequent phrases found so far tells which places of the texts are worth
counting. The trie is a double array sent to all tasks; numpy moves the states
of all places of a batch through it at once, one level after the other. Phrases
too many for a trie are marked in a bitmap by their hash instead, which lets a
few rare ones through. Either way every place left is counted by the numbers of
its words, and Spark adds up the counts of all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import output, utf8
from marketlens.session import materialize

LONGEST = 4
#: Marks every end of a piece: lower-cases A-Z and makes one mark of all.
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))
#: Word numbers of an end of a piece and of a word without a number of its own.
BREAK, OTHER = 0, 1

SPELLED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
NUMBERED = pa.schema([("first", pa.int64()), ("second", pa.int64()), ("n", pa.int64())])
#: Bits in one row of a bitmap while Spark builds it, and in the largest bitmap, as powers of two.
ROW_BITS, MOST_BITS = 15, 30


def split_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with ``b"."`` for every end of a piece."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


class Trie:
    """Double array: the child of a state by a word stands at the state's base
    plus the word's number, if that place names the state as its parent.

    State 0 is the root and state 1 is dead; the state of a single word is the
    word's number.
    """

    def __init__(self, words: int) -> None:
        self.words = words
        self.base = np.zeros(2 * words, np.int32)
        self.parent = np.full(2 * words, -1, np.int32)
        self.parent[2:words] = 0

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        places = self.base[states] + words
        return np.where(self.parent[places] == states, places, OTHER)

    def walk(self, words: np.ndarray, length: int) -> np.ndarray:
        """For every place, the state that the ``length`` words from there reach."""
        states = np.zeros(max(0, len(words) - length + 1), np.int32)
        for depth in range(length):
            states = self.step(states, words[depth:depth + len(states)])
        return states

    def holds(self, words: np.ndarray, length: int) -> np.ndarray:
        """For every place, whether the ``length`` words from there are in the trie."""
        return self.walk(words, length) != OTHER

    def extend(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Add children to states that have none yet; returns the new states.

        All children of a state move to a base drawn at random until none meets
        a place in use: large families one by one while there is much room, all
        others together. An eighth of the new room is filled at most.
        """
        first = len(self.parent) - self.words
        room = 8 * len(states) + self.words
        self.base = np.concatenate([self.base, np.zeros(room, np.int32)])
        self.parent = np.concatenate([self.parent, np.full(room, -1, np.int32)])
        parents, family, sizes = np.unique(states, return_inverse=True, return_counts=True)
        draw = np.random.default_rng(len(self.parent))
        order = np.argsort(family, kind="stable")
        ends = np.cumsum(sizes)
        for large in sorted(np.flatnonzero(sizes > 12), key=lambda f: -sizes[f]):
            children, tries = words[order[ends[large] - sizes[large]:ends[large]]], 1
            while True:
                bases = draw.integers(first, first + room - self.words, tries)
                fits = (self.parent[bases[:, None] + children] < 0).all(axis=1)
                if fits.any():
                    break
                tries = min(2 * tries, 1 + (1 << 18) // len(children))
            self.base[parents[large]] = bases[fits.argmax()]
            self.parent[self.base[parents[large]] + children] = parents[large]
        left = np.flatnonzero(sizes[family] <= 12)
        while len(left):
            own = family[left]
            places = draw.integers(first, first + room - self.words, len(parents))[own] + words[left]
            claims = np.full(len(self.parent), -1, np.int32)
            claims[places] = own
            blocked = np.zeros(len(parents), bool)
            blocked[own[(self.parent[places] >= 0) | (claims[places] != own)]] = True
            settled = ~blocked[own]
            self.parent[places[settled]] = states[left[settled]]
            self.base[states[left[settled]]] = places[settled] - words[left[settled]]
            left = left[~settled]
        return self.base[states] + words


def _pack(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``length`` words at some places, two word numbers in each
    of two integers; those of absent words are 0."""
    own = [words[at + i].astype(np.int64) if i < length else np.zeros(len(at), np.int64) for i in range(LONGEST)]
    return own[0] << 32 | own[1], own[2] << 32 | own[3]


def _unpack(first: np.ndarray, second: np.ndarray, length: int) -> list[np.ndarray]:
    return [(half >> shift & 0x7FFFFFFF).astype(np.int32) for half in (first, second) for shift in (32, 0)][:length]


def _spots(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of packed phrases below two to the power of ``bits``."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ mixed >> np.uint64(32)) + second.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class Marks:
    """Bitmap of hashes: knows every phrase marked in it, and takes about one in
    sixteen others for marked."""

    def __init__(self, spots: DataFrame, bits: int) -> None:
        self.bits = bits
        self.map = np.zeros((1 << bits - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
        rows = spots.groupBy(F.shiftright("spot", ROW_BITS).alias("row")).agg(
            F.bitmap_construct_agg(F.col("spot") % (1 << ROW_BITS)).alias("marks"))
        for row in rows.toLocalIterator():
            self.map[row["row"]] = np.frombuffer(row["marks"], np.uint8)

    @staticmethod
    def bits_for(rows: int) -> int:
        return min(MOST_BITS, max(ROW_BITS, (16 * rows).bit_length()))

    @classmethod
    def of_phrases(cls, packed: DataFrame, rows: int) -> Marks:
        bits = cls.bits_for(rows)

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spots = _spots(batch["first"].to_numpy(), batch["second"].to_numpy(), bits)
                yield pa.RecordBatch.from_arrays([pa.array(spots)], ["spot"])

        return cls(packed.select("first", "second").mapInArrow(hashed, "spot long"), bits)

    @classmethod
    def of_words(cls, words: DataFrame, rows: int) -> Marks:
        bits = cls.bits_for(rows)
        return cls(words.select((F.crc32(F.col("phrase").cast("binary")) % (1 << bits)).alias("spot")), bits)

    def marked(self, spots: np.ndarray) -> np.ndarray:
        return (self.map.reshape(-1)[spots >> 3] >> (spots & 7).astype(np.uint8) & 1).astype(bool)

    def holds(self, words: np.ndarray, length: int) -> np.ndarray:
        """For every place, whether the ``length`` words from there seem marked."""
        found = np.ones(max(0, len(words) - length + 1), bool)
        for i in range(length):
            found &= words[i:i + len(found)] > OTHER
        at = np.flatnonzero(found)
        found[at] = self.marked(_spots(*_pack(words, at, length), self.bits))
        return found

    def holds_words(self, words: list[bytes]) -> np.ndarray:
        return self.marked(np.fromiter(map(crc32, words), np.int64, len(words)) % (1 << self.bits))


def _tally(found: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(lang, phrase.decode(), n) for lang, counts in found.items() for phrase, n in counts.items()]
    return output(dict(zip(SPELLED.names, zip(*rows) if rows else ([], [], []))), SPELLED)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            found.setdefault(lang, Counter()).update(split_words(text.as_py()))
        if sum(map(len, found.values())) > 200_000:
            yield _tally(found)
            found = {}
    yield _tally(found)


class Numbers:
    """The numbers of the words that the trie knows, by language."""

    def __init__(self, langs: list[str], words: list[str]) -> None:
        self.langs, self.words = pa.array(langs, pa.string()), pa.array(words, pa.string())
        self.of: dict[str, dict[bytes, int]] = {}
        for number, (lang, word) in enumerate(zip(langs, words), OTHER + 1):
            self.of.setdefault(lang, {b".": BREAK})[word.encode()] = number

    def encode(self, lang: str, words: list[bytes]) -> np.ndarray:
        get = self.of.get(lang, {b".": BREAK}).get
        return np.fromiter((get(w, OTHER) for w in words), np.int32, len(words))


def _number_texts(numbers):
    """Write texts as word numbers, about a million words in a row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.full(1, BREAK, np.int32)
        parts = [end]
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                parts += [numbers.value.encode(lang, split_words(text.as_py())), end]
                if len(parts) % 256 == 1 and sum(map(len, parts)) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], ["words"])
                    parts = [end]
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], ["words"])

    return encode


def _count_numbered(frequent, length: int):
    """Count the phrases of ``length`` numbered words that can be frequent: those
    whose first and last ``length`` - 1 words are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["words"]:
                words = np.frombuffer(run.as_py(), np.int32)
                held = frequent.value.holds(words, length - 1)
                first, second = _pack(words, np.flatnonzero(held[:-1] & held[1:] & (words[length - 1:] > OTHER)), length)
                if length == 2:
                    first, n = np.unique(first, return_counts=True)
                    second = np.zeros(len(first), np.int64)
                else:
                    order = np.lexsort((second, first))
                    first, second = first[order], second[order]
                    new = np.ones(len(first), bool)
                    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
                    starts = np.flatnonzero(new)
                    first, second, n = first[starts], second[starts], np.diff(starts, append=len(first))
                yield output({"first": first, "second": second, "n": n}, NUMBERED)

    return count


def _spell(numbers, length: int):
    """Add the language and the spelling of numbered phrases."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [pa.array(w - (OTHER + 1)) for w in _unpack(batch["first"].to_numpy(), batch["second"].to_numpy(), length)]
            phrases = pc.binary_join_element_wise(*[numbers.value.words.take(p) for p in places], " ")
            yield pa.RecordBatch.from_arrays([numbers.value.langs.take(places[0]), phrases, *batch.columns],
                                             ["lang", "phrase", *NUMBERED.names])

    return spell


def _count_others(numbers, common, length: int):
    """Count the phrases that hold a frequent word without a number, by their spelling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = np.ones(length, int)
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = [*split_words(text.as_py()), *[b"."] * length]
                coded = numbers.value.encode(lang, words)
                other = np.flatnonzero(coded == OTHER)
                other = other[common.value.holds_words([words[i] for i in other.tolist()])]
                if len(other):
                    unnumbered = np.zeros(len(coded), bool)
                    unnumbered[other] = True
                    whole = np.convolve(unnumbered | (coded > OTHER), window, "valid") == length
                    left = np.flatnonzero(whole & (np.convolve(unnumbered, window, "valid") > 0))
                    found.setdefault(lang, Counter()).update(b" ".join(words[i:i + length]) for i in left.tolist())
            yield _tally(found)

    return count


def _summed(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _most_frequent(phrases: DataFrame, known: int) -> DataFrame:
    """Up to ``known`` rows, those with the highest ``n``: a histogram of the
    counts tells where to cut."""
    level = F.floor(F.log2("n") * 64)
    cut, room = None, known
    for row in phrases.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        cut = row["level"]
    return phrases.filter(F.lit(False) if cut is None else level >= cut)


def frequent_phrases(docs: DataFrame, least: int = 30, known: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to four words that occur at least ``least`` times.

    Returns (phrases, totals): lang, phrase, length and n of every frequent
    word or phrase, and lang and total, the number of all its words.

    Up to ``known`` words get numbers, the most frequent first; phrases with other
    frequent words are counted by their spelling. The trie takes up to ``known``
    phrases of each length, and a bitmap tells where to count if there are more.
    The result doesn't depend on it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))
    words = materialize(_summed(texts.mapInArrow(_count_words, "lang string, phrase string, n long"), 1)
                        .filter("phrase <> '.'"))
    level = words.filter(F.col("n") >= least)
    held, rows = _most_frequent(level, known).select("lang", "phrase").toArrow(), level.count()
    common = spark.sparkContext.broadcast(Marks.of_words(level, rows)) if held.num_rows < rows else None
    numbers = spark.sparkContext.broadcast(Numbers(held["lang"].to_pylist(), held["phrase"].to_pylist()))
    frequent: Trie | Marks = Trie(held.num_rows + OTHER + 1)
    coded = materialize(texts.mapInArrow(_number_texts(numbers), "words binary"))
    levels = [level.withColumn("length", F.lit(1))]
    for length in range(2, LONGEST + 1):
        counted = coded.mapInArrow(_count_numbered(spark.sparkContext.broadcast(frequent), length), "first long, second long, n long")
        level = _summed(counted, least).mapInArrow(_spell(numbers, length), "lang string, phrase string, first long, second long, n long")
        if common:
            others = texts.mapInArrow(_count_others(numbers, common, length), "lang string, phrase string, n long")
            level = level.unionByName(_summed(others, least), allowMissingColumns=True)
        level = materialize(level)
        levels.append(level.select("lang", "phrase", "n", F.lit(length).alias("length")))
        if length < LONGEST:
            packed = level.filter("first IS NOT NULL").select("first", "second")
            rows = packed.count()
            if isinstance(frequent, Trie) and rows <= known:
                found = packed.toArrow()
                *start, last = _unpack(found["first"].to_numpy(), found["second"].to_numpy(), length)
                frequent.extend(reduce(frequent.step, start, np.zeros(rows, np.int32)), last)
            else:
                frequent = Marks.of_phrases(packed, rows)
    return reduce(DataFrame.unionByName, levels), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000, known: int = 1_000_000) -> DataFrame:
    """The phrases of two to four words that hold together best, by language.

    Text is lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and
    a piece into words at blanks and tabs. A phrase that occurs ``a`` times is cut
    in two wherever that lowers its score most: 2,000,000 ``a`` over the sum of
    ``l`` and ``r``, how often its two parts occur. Phrases that occur fewer than
    ``least`` times are left out, as are those of which ``covered`` percent or
    more stand within one longer phrase.

    Needs ``text`` and ``lang``; other columns are ignored. A null language
    counts as ``und``; null and empty texts hold no words; repeated rows count
    each time. Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score for the ``top`` phrases of every language: highest score first,
    then highest ``a``, then in order of their bytes.
    """
    phrases, totals = frequent_phrases(docs, least, known)
    phrases = materialize(phrases.withColumn("words", F.split("phrase", " ")))
    long = phrases.filter("length > 1")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    known_parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cut = F.col("cut")
    cuts = (long.select("lang", "phrase", "n", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
            .select("lang", "phrase", "n", "cut", part(F.lit(1), cut).alias("first"),
                    part(cut + 1, F.size("words") - cut).alias("rest"))
            .join(known_parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
            .join(known_parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]))
    score = F.expr("(2000000BD * CAST(n AS DECIMAL(20, 0))) DIV CAST(l + r AS DECIMAL(20, 0))")
    scored = (cuts.groupBy("lang", "phrase", F.col("n").alias("a"))
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size))))
    within = (phrases.filter("length > 2").select("lang", "n", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.expr("100BD * longer < CAST(a AS DECIMAL(20, 0)) * %d" % covered), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", F.col("total").alias("n"), "lowest.score"))
