"""Spelling variants: words of a corpus, each with the far more frequent word that is one edit away.

The vocabulary holds every word that is long and frequent enough. To find the
words one edit apart, each word generates its own edits and probes Bloom
filters of the vocabulary, one filter for each word length. Every block of a
filter is one 64-bit number, so a probe reads a single place. Only edits that a
filter holds are shuffled, to be looked up in the vocabulary itself; this drops
the few that were there by chance.

The filters held at once are bounded: a larger vocabulary is dealt over several turns.

Null and empty texts have no words. Repeated documents count each time.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.words import mix
from ordermill.session import stored

# Letters of UTF-8 texts: A-Z, a-z and U+00C0 to U+00FF.
_RUNS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LEAST_LENGTH, LEAST_COUNT = 6, 5
# A word is a variant if another is at least this many times as frequent.
FORM_SHARE = 5

# Distinct words a task counts before it passes them on.
COUNTED_WORDS = 200_000
# Words whose filters are held at once, with four bytes for each.
FILTER_WORDS = 1 << 24
# Longer words share one filter.
LONGEST_FILTER = 63
# Edits that a task generates at once.
CELLS = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for words of enough letters that occur often enough."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts)).cast(pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)

        for batch in batches:
            for text in batch.column(0):
                counts.update(_RUNS.findall((text.as_py() or "").encode().lower()))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _powers(length: int) -> np.ndarray:
    """The factor's powers from 0 to ``length``."""
    powers = np.full(length + 1, _FACTOR, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points (a row for each word) of the words of each length, in bounded groups."""
    places = defaultdict(list)
    for place, word in enumerate(words):
        places[len(word)].append(place)
    for length, own in places.items():
        step = max(1, CELLS // (length * len(LETTERS)))
        for at in range(0, len(own), step):
            text = "".join(words[place] for place in own[at:at + step])
            yield np.array(own[at:at + step]), np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)


class _Filters:
    """Where words go in the filters: one range of 64-bit blocks for each word length."""

    def __init__(self, lengths: dict[int, int], turns: int):
        sizes = np.ones(LONGEST_FILTER + 1, np.int64)
        for length, n in lengths.items():
            # 32 to 64 bits for each word.
            sizes[length] = 1 << math.ceil(math.log2(max(1, n / turns / 2)))
        self.turns, self.last, self.first = turns, (sizes - 1).astype(np.uint64), np.cumsum(sizes) - sizes
        self.blocks = int(sizes.sum())

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Turn, block and bits of words of one length."""
        mixed, own = mix(hashes), min(length, LONGEST_FILTER)
        bits = np.uint64(1) << (mixed >> np.uint64(58))
        for shift in (52, 46, 40):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return (mix(mixed) % np.uint64(self.turns)).astype(np.int32), (mixed & self.last[own]).astype(np.int64) + self.first[own], bits


def _filled(words: DataFrame, filters: _Filters, turn: int) -> np.ndarray:
    """The blocks of one turn. Its size follows ``FILTER_WORDS``, not the vocabulary."""
    @F.arrow_udf("turn int, block long, bits long")
    def place(column: pa.Array) -> pa.Array:
        found = [np.zeros(len(column), kind) for kind in (np.int32, np.int64, np.uint64)]
        for own, codes in _by_length(column.to_pylist()):
            length = codes.shape[1]
            for values, part in zip(found, filters.places(codes @ _powers(length)[:-1], length)):
                values[own] = part
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2].view(np.int64))], names=["turn", "block", "bits"])

    rows = (words.select(place("word").alias("at")).where(F.col("at.turn") == turn)
            .groupBy("at.block").agg(F.bit_or("at.bits").alias("bits")).toArrow())
    blocks = np.zeros(filters.blocks, np.uint64)
    blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return blocks


def _probed(word: np.ndarray, filters: _Filters, blocks: np.ndarray, turn: int) -> Iterator[tuple[int, int, int]]:
    """Edits of words of one length that the filters hold: the word's row, the place, and the new letter (0: none).

    Each two words meet once: from the longer one by a deletion, from the first one by a replacement.
    """
    length, powers = word.shape[1], _powers(word.shape[1])
    before = np.zeros((len(word), length + 1), np.uint64)
    np.cumsum(word * powers[:-1], axis=1, out=before[:, 1:])
    whole = before[:, -1:]

    def held(hashes: np.ndarray, size: int) -> np.ndarray:
        turns, places, bits = filters.places(hashes, size)
        return (turns == turn) & (blocks[places] & bits == bits)

    # In a run of equal letters, dropping any gives the same word.
    last_of_run = np.ones(word.shape, bool)
    last_of_run[:, :-1] = word[:, :-1] != word[:, 1:]
    for row, at in np.argwhere(last_of_run & held(before[:, :-1] + (whole - before[:, 1:]) * _INVERSE, length - 1)).tolist():
        yield row, at, 0
    step = max(1, CELLS // (len(word) * len(LETTERS)))
    for first in range(0, length, step):
        own = word[:, first:first + step, None]
        edits = whole[:, :, None] + (LETTERS - own) * powers[first:first + step][:own.shape[1], None]
        for row, at, letter in np.argwhere((LETTERS > own) & held(edits, length)).tolist():
            yield row, first + at, int(LETTERS[letter])


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` with its number ``near_n``, for each two words one edit apart, both ways. ``words`` is read several times."""
    spark = words.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST_FILTER))
    lengths = {row.length: row.n for row in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    turns = max(1, -(-sum(lengths.values()) // FILTER_WORDS))
    filters, schema = _Filters(lengths, turns), pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string())])

    def candidates(turn: int) -> DataFrame:
        blocks = spark.sparkContext.broadcast(_filled(words, filters, turn))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, numbers, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
                for own, codes in _by_length(texts):
                    for row, at, letter in _probed(codes, filters, blocks.value, turn):
                        text = texts[own[row]]
                        rows.append((text, numbers[own[row]], text[:at] + (chr(letter) if letter else "") + text[at + 1:]))
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows) if rows else [[]] * 3)), schema)

        return words.mapInArrow(probe, "word string, n long, near string")

    found = candidates(0)
    for turn in range(1, turns):
        found = found.union(candidates(turn))
    pairs = stored(found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near_words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and the ``root`` its ``form`` leads to. Frequencies grow at each step, so chains are short and never close."""
    roots = links.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(further, "root", "left"), "roots")
        roots = jumped.select("word", F.coalesce("next", "root").alias("root"))
        if jumped.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      form_share: int = FORM_SHARE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of the vocabulary.

    ``form`` is the most frequent of the words one edit away, the first of them
    in code-point order, if it is ``form_share`` times as frequent; else null.
    ``root`` is where the forms of forms lead, or the word itself.
    """
    words = stored(vocabulary(docs, least_length, least_count), "vocabulary")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= form_share * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word_forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
