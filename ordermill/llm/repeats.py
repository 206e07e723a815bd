"""Repeated passages: every run of words that an earlier document already holds is removed.

Seeds are short word runs chosen so that two texts sharing a passage of
``WINDOW`` words also share a seed inside it (winnowing). Seeds that several
texts hold are extended to both sides: all windows around them are compared,
and windows found in a document with a smaller id are marked. Neighbouring
windows make up the repeat, at its full length.

Copies of a whole text need no search: only the first of them is looked at,
the others are removed entirely.

Null and empty texts, and texts shorter than a window, lose nothing. Rows that
repeat a ``doc_id`` never remove words from each other. Rows without one
neither lose words nor take them from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.words import WordHashes, mix, sequence_hashes
from ordermill.session import stored

WINDOW = 13
SEED_WORDS = 5
# Documents whose words are hashed together.
CHUNK_TEXTS = 256

_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def window_seeds(words: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """For each window its seed: the smallest hash among the short runs inside it."""
    smallest, covered, wanted = sequence_hashes(words, SEED_WORDS), 1, width - SEED_WORDS + 1
    while covered < wanted and len(smallest):
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0]
        covered += step
    return smallest


def _for_each_text(docs: DataFrame, schema: str, build: Callable[..., dict], *more: str) -> DataFrame:
    """A row that ``build`` makes of each document: its id, words, their hashes and further columns."""
    columns = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, schema.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            made = []
            for doc_id, text, *rest in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                words = (text.as_py() or "").encode().split()
                made.append(build(doc_id, words, hashes.of(words), *(value.values for value in rest)))
            yield pa.RecordBatch.from_pylist(made, columns)

    return docs.select("doc_id", "text", *more).mapInArrow(run, schema)


def _profile(doc_id: int, words: list[bytes], _: np.ndarray) -> dict:
    return {"doc_id": doc_id, "n_words": len(words), "digest": hashlib.sha256(b" ".join(words)).digest()}


def _for_each_chunk(docs: DataFrame, schema: str, build: Callable[..., dict], *more: str) -> DataFrame:
    """Rows that ``build`` makes of a few hundred documents at once: ids, word hashes and each word's document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                ids, texts, *rest = batch.slice(at, CHUNK_TEXTS).columns
                words = [(text.as_py() or "").encode().split() for text in texts]
                document = np.repeat(np.arange(len(words)), [len(own) for own in words])
                yield pa.RecordBatch.from_pydict(build(ids.to_numpy(zero_copy_only=False), hashes.of([*chain.from_iterable(words)]),
                                                       document, *rest))

    return docs.select("doc_id", "text", *more).mapInArrow(run, schema)


def _seed_runs(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows inside one document, the document and the seed of each, and where the next seed begins."""
    inside = np.flatnonzero(document[:max(0, len(document) - WINDOW + 1)] == document[WINDOW - 1:])
    seeds, owners = window_seeds(hashes)[inside], document[inside]
    begins = np.ones(len(seeds), bool)
    begins[1:] = (seeds[1:] != seeds[:-1]) | (owners[1:] != owners[:-1])
    return inside, owners, seeds, begins


def _own(seeds: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """One number for a seed in a document."""
    return mix(seeds + mix(owners.astype(np.uint64)))


def _seeds(ids: np.ndarray, hashes: np.ndarray, document: np.ndarray) -> dict:
    _, owners, seeds, begins = _seed_runs(hashes, document)
    owners, seeds = owners[begins], seeds[begins]
    _, once = np.unique(_own(seeds, owners), return_index=True)
    return {"seed": seeds[once].view(np.int64), "doc_id": ids[owners[once]]}


def _windows(ids: np.ndarray, hashes: np.ndarray, document: np.ndarray, near: pa.ListArray) -> dict:
    inside, owners, seeds, begins = _seed_runs(hashes, document)
    wanted = _own(near.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(near)), near.value_lengths().to_numpy()))
    chosen = np.isin(_own(seeds[begins], owners[begins]), wanted)[np.cumsum(begins) - 1]
    return {"window": sequence_hashes(hashes, WINDOW)[inside[chosen]].view(np.int64), "doc_id": ids[owners[chosen]]}


def covered_words(hashes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which words lie in a window of the given hashes."""
    starts = np.isin(sequence_hashes(hashes, WINDOW), repeated)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:len(starts)] += starts
    edges[WINDOW:WINDOW + len(starts)] -= starts
    return np.cumsum(edges)[:-1] > 0


def _cut(doc_id: int, words: list[bytes], hashes: np.ndarray, repeated: pa.Array) -> dict:
    gone = covered_words(hashes, repeated.to_numpy().view(np.uint64))
    kept = b" ".join(word for word, cut in zip(words, gone.tolist()) if not cut)
    return _profile(doc_id, words, hashes) | {"n_removed": int(gone.sum()), "kept": kept.decode()}


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``text_digest`` and ``kept`` for each row of ``docs``.

    ``text_digest`` is the SHA-256 of the words joined by spaces. ``kept`` holds
    what is left of a text that lost words, and is null where nothing was removed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(_for_each_text(docs, "doc_id long, n_words long, digest binary", _profile), "text_profiles")
    firsts = stored(profiles.where(F.col("n_words") >= WINDOW).groupBy("digest")
                    .agg(F.min("doc_id").alias("first_id"), F.count("doc_id").alias("copies")), "distinct_texts")

    docs = docs.where("doc_id is not null")
    seeds = stored(_for_each_chunk(docs, "seed long, doc_id long", _seeds), "seeds")
    shared = stored(seeds.groupBy("seed").agg(F.count("*").alias("holders")).where("holders > 1"), "shared_seeds")
    # A seed held by more documents than there are copies of this text is in another text too.
    near = stored(seeds.join(shared, "seed").join(firsts, F.col("doc_id") == F.col("first_id"))
                  .where("holders > copies").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "seeds_by_text")

    windows = _for_each_chunk(docs.join(near, "doc_id"), "window long, doc_id long", _windows, "seeds")
    owners = (windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").select(F.bitwise_not("window").alias("key"), "owner"))
    # The inverted key makes both sides exchange right below the join, where Spark can split a window that many texts hold.
    repeated = (windows.select(F.bitwise_not("window").alias("key"), "window", "doc_id").join(owners, "key")
                .where("doc_id > owner").groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    cut = _for_each_text(docs.join(repeated, "doc_id"),
                         "doc_id long, n_words long, digest binary, n_removed long, kept string", _cut, "windows")

    whole = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return (profiles.join(firsts, "digest", "left")
            .join(cut.drop("n_words").dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"], "left")
            .select("doc_id", "n_words", F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.col("digest").alias("text_digest"), F.when(whole, F.lit("")).otherwise(F.col("kept")).alias("kept")))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    digest = F.when(F.col("kept").isNull(), F.lower(F.hex("text_digest"))).otherwise(F.sha2("kept", 256))
    return found.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
