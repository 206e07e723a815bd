"""Language identification with hyperdimensional letter profiles.

Every letter owns a fixed random vector of +1 and -1. A run of three letters
is the product of their vectors, each rotated by its place (binding), and a
text is the sum of its letter runs (bundling). A language's prototype is the
sum over its training texts; a text gets the language whose prototype has the
highest cosine with it.

Texts that are null or hold no letter are ``und`` with score 0. Ties go to the
alphabetically first language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
# Documents that each language is learned from, at most.
MAX_TRAINING_DOCUMENTS = 4_000

# Letters share 64 symbols: 0 is any gap between words, a-z have their own, others are dealt over the rest.
_SYMBOLS = 64


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(20_240_501).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))


class _Profiles:
    """Vectors of the letter runs met so far in this task (at most 64 cubed) and the texts' sums of them."""

    def __init__(self) -> None:
        self.place = np.full(_SYMBOLS ** 3, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        self.known = 0

    def rows(self, runs: np.ndarray) -> np.ndarray:
        new = runs[self.place[runs] < 0]
        if len(new):
            letters = _letter_vectors()
            bound = (np.roll(letters, 2, 1)[new // _SYMBOLS ** 2] * np.roll(letters, 1, 1)[new // _SYMBOLS % _SYMBOLS]
                     * letters[new % _SYMBOLS])
            self.place[new] = np.arange(self.known, self.known + len(new))
            if self.known + len(new) > len(self.vectors):
                grown = np.empty((max(2 * len(self.vectors), self.known + len(new)), DIMENSIONS), np.int8)
                grown[:self.known] = self.vectors[:self.known]
                self.vectors = grown
            self.vectors[self.known:self.known + len(new)] = bound
            self.known += len(new)
        return self.place[runs]

    def of(self, text: str | None) -> np.ndarray | None:
        """The bundled vector of a text, or None without letters."""
        symbols = letter_symbols(text)
        if symbols is None:
            return None
        runs, counts = np.unique((symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:], return_counts=True)
        total, rows = np.zeros(DIMENSIONS, np.float32), self.rows(runs)
        for at in range(0, len(rows), 4096):
            total += counts[at:at + 4096].astype(np.float32) @ self.vectors[rows[at:at + 4096]].astype(np.float32)
        return total


@cache
def _symbol_table() -> np.ndarray:
    """Symbol of each character of the Basic Multilingual Plane; characters beyond it count by their low bits."""
    table = np.zeros(1 << 16, np.int32)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return table


def letter_symbols(text: str | None) -> np.ndarray | None:
    """Symbols of the text with one gap between words and at both ends; None without letters."""
    if not text:
        return None
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if codes.max() < 1 << 16:
        symbols = _symbol_table()[codes]
    else:
        wide = np.array([27 + ord(c) % (_SYMBOLS - 27) if ord(c) >= 1 << 16 and c.isalpha() else 0 for c in text],
                        np.int32)
        symbols = np.where(codes < 1 << 16, _symbol_table()[codes & 0xFFFF], wide)
    symbols = np.concatenate(([0], symbols, [0]))
    symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))]
    return symbols if len(symbols) > 2 else None


def train(examples: DataFrame, text: str = "text", label: str = "lang") -> dict[str, np.ndarray]:
    """A unit prototype vector per label; rows without a label or letters teach nothing.

    Each task sums the profiles it sees, so what is gathered is one vector per task and label.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = _Profiles(), {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                if (vector := profiles.of(value.as_py())) is not None:
                    # Long texts must not outweigh short ones.
                    sums[name] = sums.get(name, 0) + vector / np.linalg.norm(vector)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"label": pa.array([name] * DIMENSIONS), "place": np.arange(DIMENSIONS),
                                              "value": vector.astype(np.float64)})

    sums = (examples.select(F.col(text), F.col(label).cast("string")).where(F.col(label).isNotNull())
            .mapInArrow(bundle, "label string, place long, value double")
            .groupBy("label", "place").agg(F.sum("value").alias("value"))
            .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile")))
    prototypes = {row.label: np.array([x.value for x in row.profile]) for row in sums.collect()}
    return {name: vector / np.linalg.norm(vector) for name, vector in sorted(prototypes.items())}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` (the cosine, 0 to 1) for each text."""
    names = [*prototypes, UNKNOWN]
    matrix = np.array([*prototypes.values()], np.float32).reshape(len(prototypes), DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = _Profiles()
        for texts in batches:
            best, scores = np.full(len(texts), len(matrix)), np.zeros(len(texts))
            for i, value in enumerate(texts):
                vector = profiles.of(value.as_py()) if len(matrix) else None
                if vector is not None:
                    cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                    best[i] = np.argmax(cosines)
                    scores[i] = min(1.0, max(0.0, cosines[best[i]]))
            yield pa.StructArray.from_arrays([pa.array(np.array(names, object)[best], pa.string()), pa.array(scores)],
                                             names=["lang", "score"])

    return classify(text)


def held_out(doc_id: str | Column) -> Column:
    """True for the quarter of all documents that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4
                      == 2, F.lit(False))


def train_on_documents(docs: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Prototypes from at most ``limit`` labelled documents of each language outside the held-out quarter.

    Documents are dealt into ``limit`` lots by hashed id, and each language takes one from each
    lot. So rare languages are learned as well, and frequent ones need no sorting.
    """
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(limit))
    chosen = (docs.where(F.col("lang").isNotNull() & ~held_out("doc_id"))
              .groupBy("lang", lot.alias("lot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    # At most `limit` ids for each language, of which the driver holds a prototype as well.
    return train(docs.where(~held_out("doc_id")).join(F.broadcast(chosen), "doc_id", "left_semi"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it is held out from training, its language and the cosine with that language."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    found = docs.select("doc_id", identify(F.col("text"), train_on_documents(docs)).alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
