"""Hard negatives: for an anchor and a similar vector of its label, similar vectors of other labels.

Every vector is a candidate. Candidates are ordered by label and along a Hilbert
curve, so neighbours stay together, and stored in blocks: one Parquet row holds a
few thousand vectors, and beside them a zone map, the least and the greatest value of
each dimension.

An anchor looks for the highest scores inside some windows of scores. Interval
arithmetic on a zone map bounds the scores an anchor can reach in a block, so a
narrow scan of the zone maps tells which blocks are needed at all. In these, only
anchors whose windows meet the bounds are scored. The more an anchor has found,
the narrower its windows get.

Anchors come in turns of bounded size that are broadcast, so candidates never move
after they are stored.

Vectors with a null or non-finite component, without a label or without an id
take no part. Shorter vectors count as filled up with zeros. Repeated rows count
once. Scores are exact up to 2 ** 53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.topk import top_k_per_group
from ordermill.session import stored

BLOCK_ROWS = 4096
# Anchors that search at a time.
TURN_ANCHORS = 1 << 15
# Scores a task computes, and findings it gathers, before it sorts them.
CELLS = 1 << 20

CURVE_DIMENSIONS, CURVE_BITS = 12, 5

_BLOCK = pa.schema([("block", pa.int64()), ("first_label", pa.int64()), ("last_label", pa.int64()), ("least", pa.binary()),
                    ("greatest", pa.binary()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())])
_ZONE = ["block", "first_label", "last_label", "least", "greatest"]


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``points``, whose coordinates have ``bits`` bits."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & lower)
            axis ^= swapped
            axes[0] ^= np.where(turned, lower, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    index = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(-1, width)


def _whole_numbers(scale: int, width: int) -> Column:
    """The vectors as ``floor(scale * x)``, filled up to ``width``; null if a component is null or not finite."""
    @F.arrow_udf(T.BinaryType())
    def convert(vectors: pa.Array) -> pa.Array:
        result = []
        for vector in vectors:
            values = vector.values
            own = None if values is None else np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
            result.append(np.pad(own, (0, width - len(own))).astype(np.float32).tobytes()
                          if own is not None and np.isfinite(own).all() else None)
        return pa.array(result, pa.binary())

    return convert("embedding")


def _curve(width: int) -> Column:
    """Place of a vector's direction along a Hilbert curve through a few random projections."""
    @F.arrow_udf(T.LongType())
    def place(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors, width).astype(np.float64)
        directions = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        projected = directions @ np.random.default_rng(11).standard_normal((width, CURVE_DIMENSIONS))
        # Projections of unit vectors are nearly all within 3.
        cells = np.clip((projected + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pa.array(hilbert_index(cells.astype(np.int64), CURVE_BITS))

    return place("vector")


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """The vectors in order, a few thousand to a row, with their zone maps."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], TaskContext.get().partitionId() << 32

        def block(columns: pa.Table) -> pa.RecordBatch:
            columns = columns.combine_chunks()
            labels, vectors = columns["label"].to_numpy(), _matrix(columns["vector"], width)
            row = (number, int(labels.min()), int(labels.max()), vectors.min(axis=0).tobytes(), vectors.max(axis=0).tobytes(),
                   columns["vec_id"].to_numpy().tobytes(), labels.tobytes(), vectors.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _BLOCK)], schema=_BLOCK)

        for batch in batches:
            held.append(batch)
            while sum(part.num_rows for part in held) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                yield block(rows[:BLOCK_ROWS])
                number, held = number + 1, rows[BLOCK_ROWS:].to_batches()
        if sum(part.num_rows for part in held):
            yield block(pa.Table.from_batches(held))

    # Equal vectors may be many; their ids keep them apart.
    order = ["label", "curve", "vec_id"]
    return (rows.withColumn("curve", _curve(width)).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("vec_id", "label", "vector").mapInArrow(
                cut, "block long, first_label long, last_label long, least binary, greatest binary, "
                     "ids binary, labels binary, vectors binary"))


@dataclass
class _Anchors:
    """Anchors of one turn; the arrays ``lows`` and ``highs`` have a column for each window of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool

    def meeting(self, zone: dict, lows: np.ndarray) -> np.ndarray:
        """Anchors for which the block may hold a score inside a window."""
        least, greatest = (np.frombuffer(zone[name], np.float32).astype(np.float64) for name in ("least", "greatest"))
        if self.same_label:
            able = (zone["first_label"] <= self.labels) & (self.labels <= zone["last_label"])
        else:
            able = (zone["first_label"] != self.labels) | (self.labels != zone["last_label"])
        able = np.flatnonzero(able)
        up, down = np.maximum(self.vectors[able], 0), np.minimum(self.vectors[able], 0)
        lowest, highest = up @ least + down @ greatest, up @ greatest + down @ least
        return able[((lowest[:, None] <= self.highs[able]) & (highest[:, None] >= lows[able])).any(axis=1)]


def _best(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` findings of each slot: highest scores, then smallest ids; repeats count once."""
    order = np.lexsort((ids, -scores, slots))
    slots, scores, ids = slots[order], scores[order], ids[order]
    new = np.ones(len(slots), bool)
    new[1:] = (slots[1:] != slots[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    slots, scores, ids = slots[new], scores[new], ids[new]
    first = np.arange(len(slots)) - np.searchsorted(slots, slots) < k
    return slots[first], scores[first], ids[first]


def _highest_scores(anchors: DataFrame, blocks: DataFrame, width: int, windows: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``vec_id``, ``score`` and ``rank``: the ``k`` highest scores in each window of each anchor.

    ``anchors`` have the arrays ``lows`` and ``highs`` with a number for each window.
    """
    spark = anchors.sparkSession
    turns = max(1, -(-anchors.count() // TURN_ANCHORS))
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(turn: int) -> DataFrame:
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow()
        lows, highs = (np.array(own[name].to_pylist(), np.float64).reshape(-1, windows) for name in ("lows", "highs"))
        shared = spark.sparkContext.broadcast(_Anchors(own["vec_id"].to_numpy(), own["label"].to_numpy(),
                                                       _matrix(own["vector"], width).astype(np.float64), lows, highs, same_label))

        def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [zone["block"] for zone in batch.to_pylist() if len(shared.value.meeting(zone, shared.value.lows))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["block"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searching, waiting = shared.value, 0
            lows = searching.lows.copy()
            found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]

            def settle() -> None:
                nonlocal found, waiting
                slots, scores, ids = _best(*map(np.concatenate, zip(*found)), k)
                found, waiting = [(slots, scores, ids)], 0
                # Whoever has k findings looks for no lower scores.
                last = np.flatnonzero(np.arange(len(slots)) - np.searchsorted(slots, slots) == k - 1)
                lows.ravel()[slots[last]] = scores[last]

            for block in (row for batch in batches for row in batch.to_pylist()):
                meeting = searching.meeting(block, lows)
                ids, labels = (np.frombuffer(block[name], np.int64) for name in ("ids", "labels"))
                vectors = np.frombuffer(block["vectors"], np.float32).reshape(-1, width).astype(np.float64)
                step = max(1, CELLS // len(ids))
                for at in range(0, len(meeting), step):
                    some = meeting[at:at + step]
                    scores = searching.vectors[some] @ vectors.T
                    fits = ((searching.labels[some, None] == labels) == same_label) & (searching.ids[some, None] != ids)
                    for window in range(windows):
                        inside = (scores >= lows[some, window, None]) & (scores <= searching.highs[some, window, None]) & fits
                        row, column = np.nonzero(inside)
                        found.append((some[row] * windows + window, scores[row, column], ids[column]))
                        waiting += len(row)
                    if waiting > CELLS:
                        settle()
            settle()
            slots, scores, ids = found[0]
            yield pa.RecordBatch.from_arrays([pa.array(searching.ids[slots // windows]), pa.array((slots % windows).astype(np.int32)),
                                              pa.array(ids), pa.array(scores.astype(np.int64))], schema=schema)

        read = blocks.select(*_ZONE).mapInArrow(needed, "block long")
        found = blocks.join(read, "block", "left_semi").mapInArrow(scan, "anchor_id long, window int, vec_id long, score long")
        return stored(top_k_per_group(found.distinct(), ["anchor_id", "window"], [F.desc("score"), F.asc("vec_id")], k), "highest_scores")

    result = search(0)
    for turn in range(1, turns):
        result = result.union(search(turn))
    return result


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` have ``vec_id``, ``embedding`` and ``label``. Scores are inner products of
    the components times ``scale``, rounded down. The positives of an anchor are the
    nearest vectors of its label. For each of them, the nearest ``negatives`` of other
    labels are given that score no higher than it does, and at least ``least_percent`` of that.
    """
    width = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), _whole_numbers(scale, width).alias("vector"),
                           is_anchor.alias("is_anchor"))
    rows = stored(whole.where("vec_id is not null and label is not null and vector is not null"), "whole_vectors")
    blocks = stored(_blocks(rows, width), "vector_blocks")
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector").distinct()

    anywhere = {"lows": F.array(F.lit(-np.inf)), "highs": F.array(F.lit(np.inf))}
    near = _highest_scores(anchors.withColumns(anywhere), blocks, width, 1, True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda near: near["positive_score"].cast("double"))
    lows = F.transform("scores", lambda score: F.ceil(score * least_percent / 100).cast("double"))

    def filled(edges: Column | str, value: float) -> Column:
        # No score lies in the windows of missing positives.
        return F.slice(F.concat(edges, F.array_repeat(F.lit(value), positives)), 1, positives)

    windows = near.groupBy("anchor_id").agg(scores.alias("scores")).select(
        F.col("anchor_id").alias("vec_id"), filled(lows, np.inf).alias("lows"), filled("scores", -np.inf).alias("highs"))
    far = _highest_scores(anchors.join(windows, "vec_id"), blocks, width, positives, False, negatives)
    return far.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
