"""Benchmark decontamination: passages of evaluation items are found in training texts and can be cut out.

Words are runs of a-z, digits and non-ASCII characters after lower-casing A-Z.
Thirteen consecutive words of an item form a window; an item with fewer words
is one window. Tasks index their documents shard by shard (:mod:`fm_index`)
and look up every window in each shard.

Words that no item holds cannot be part of a window, so a shard keeps only
stretches of benchmark words that are long enough for the shortest window.

A document is contaminated when windows cover at least one word in twenty.
Null texts and texts without words hold no window; items without words have
none. Rows that repeat an item's id count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.fm_index import FmIndex

WINDOW = 13
# Symbols in one index: bounds a task's memory (about 200 bytes each while it is built).
SHARD_SYMBOLS = 1 << 18
# Benchmark text sent to the tasks at once; larger benchmarks are searched for in blocks of this size.
BLOCK_BYTES = 4 << 20
# Windows looked up together; bounds the memory of a search.
WINDOWS_AT_ONCE = 1 << 16

_OTHER = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20 for b in range(256))
_HIT = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
                  ("items", pa.list_(pa.string()))])
_HIT_DDL = "n_words long, starts array<int>, ends array<int>, items array<string>"


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_OTHER).split()


@dataclass
class Windows:
    """The distinct windows of one length: where each starts in the items' symbols, and the items that hold it."""

    length: int
    starts: np.ndarray
    # Window w belongs to owners[bounds[w]:bounds[w + 1]].
    bounds: np.ndarray
    owners: np.ndarray


@dataclass
class Phrases:
    """A block of items as symbols in a row, and their windows. Windows are places in that row, so they take little room."""

    symbols: dict[bytes, int]
    names: list[str]
    text: np.ndarray
    windows: list[Windows]

    @classmethod
    def of(cls, items: list[tuple[str, str]], width: int) -> "Phrases":
        symbols: dict[bytes, int] = {}
        ids = [[symbols.setdefault(word, len(symbols) + 1) for word in plain_words(text)] for _, text in items]
        text = np.array([symbol for own in ids for symbol in own], np.int32)
        sizes = np.array([len(own) for own in ids], np.int64)
        begins, lengths, windows = np.cumsum(sizes) - sizes, np.minimum(sizes, width), []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            number = sizes[own] - length + 1
            owners = np.repeat(own, number)
            starts = np.arange(number.sum()) + np.repeat(begins[own] - np.cumsum(number) + number, number)
            _, first, window = np.unique(text[starts[:, None] + np.arange(length)], axis=0,
                                         return_index=True, return_inverse=True)
            window = window.ravel()
            by_window = np.argsort(window, kind="stable")
            bounds = np.concatenate(([0], np.cumsum(np.bincount(window))))
            windows.append(Windows(length, starts[first], bounds, owners[by_window].astype(np.int32)))
        return cls(symbols, [name for name, _ in items], text, windows)

    @property
    def shortest(self) -> int:
        return self.windows[0].length


def _stretches(known: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of benchmark words that could hold a window."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], known > 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    return starts[long_enough], ends[long_enough]


class _Shard:
    """Documents gathered for one index, and the windows found in them."""

    def __init__(self, phrases: Phrases) -> None:
        self.phrases = phrases
        self.bits = len(phrases.symbols).bit_length()
        self.n_words: list[int] = []
        self.pieces, self.documents, self.places, self.size = [np.zeros(1, np.int64)], [[-1]], [[0]], 1

    def add(self, text: str | None) -> None:
        words = plain_words(text)
        known = np.fromiter(map(self.phrases.symbols.get, words, [0] * len(words)), np.int64, len(words))
        for start, end in zip(*_stretches(known, self.phrases.shortest)):
            # Each stretch is followed by a separator.
            self.pieces += [known[start:end], np.zeros(1, np.int64)]
            self.documents.append(np.full(end - start + 1, len(self.n_words)))
            self.places.append(np.arange(start, end + 1))
            self.size += end - start + 1
        self.n_words.append(len(words))

    def results(self) -> list[dict]:
        found = [{"n_words": n, "starts": [], "ends": [], "items": set()} for n in self.n_words]
        if self.size > 1:
            index = FmIndex(np.concatenate(self.pieces), self.bits)
            documents, places = np.concatenate(self.documents), np.concatenate(self.places)
            for windows in self.phrases.windows:
                for begin in range(0, len(windows.starts), WINDOWS_AT_ONCE):
                    starts = windows.starts[begin:begin + WINDOWS_AT_ONCE]
                    first, last = index.search(self.phrases.text[starts[:, None] + np.arange(windows.length)].astype(np.int64))
                    counts = last - first
                    rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    at = index.locate(rows)
                    for document, place, window in zip(documents[at].tolist(), places[at].tolist(),
                                                       np.repeat(np.arange(begin, begin + len(starts)), counts).tolist()):
                        hit = found[document]
                        hit["starts"].append(place)
                        hit["ends"].append(place + windows.length)
                        owners = windows.owners[windows.bounds[window]:windows.bounds[window + 1]]
                        hit["items"].update(self.phrases.names[owner] for owner in owners.tolist())
        return [hit | merged(hit) for hit in found]


def merged(hit: dict) -> dict:
    """Overlapping and touching spans made one; each item once."""
    starts, ends = [], []
    for start, end in sorted(zip(hit["starts"], hit["ends"])):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return {"starts": starts, "ends": ends, "items": sorted(set(hit["items"]))}


def _search_block(items: list[tuple[str, str]], width: int) -> Callable[[Column], Column]:
    phrases = Phrases.of(items, width)

    @F.arrow_udf(_HIT_DDL)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, shard = [], _Shard(phrases) if phrases.windows else None
            for text in texts:
                if shard is None:
                    found.append({"n_words": len(plain_words(text.as_py())), "starts": [], "ends": [], "items": []})
                    continue
                shard.add(text.as_py())
                if shard.size >= SHARD_SYMBOLS:
                    found += shard.results()
                    shard = _Shard(phrases)
            yield pa.array(found + (shard.results() if shard else []), _HIT)

    return search


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, fetched partition by partition."""
    block, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull() & F.col(item).isNotNull()).select(F.col(item).cast("string"), text)
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(text: Column, benchmark: DataFrame, width: int = WINDOW) -> Column:
    """A struct for each text: its words, merged spans of words that windows cover, and the items they come from."""
    found = None
    for block in benchmark_blocks(benchmark):
        hits = _search_block(block, width)(text)
        found = hits if found is None else _merge_blocks(found, hits)
    return found


def _merge_blocks(left: Column, right: Column) -> Column:
    @F.arrow_udf(_HIT_DDL)
    def merge(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pairs = zip(lefts.to_pylist(), rights.to_pylist())
        return pa.array([a | merged({k: a[k] + b[k] for k in ("starts", "ends", "items")}) for a, b in pairs], _HIT)

    return merge(left, right)


def hit_words(found: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(F.zip_with(found["starts"], found["ends"], lambda start, end: (end - start).cast("long")),
                       F.lit(0).cast("long"), lambda total, words: total + words)


def is_contaminated(found: Column) -> Column:
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items they come from, and the verdict."""
    found = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", find_passages(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet")).alias("found"))
    hit = F.col("found")
    return found.select("doc_id", hit["n_words"].alias("n_words"), hit_words(hit).alias("n_hit"),
                        F.size(hit["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
                        is_contaminated(hit).alias("contaminated"))
