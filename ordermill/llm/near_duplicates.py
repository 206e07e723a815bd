"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. The sketch deals the hashed
shingles over buckets and keeps, for the smallest hash of each bucket, the
number of leading zeros and a few bits of mantissa. Empty buckets of short
documents borrow from filled ones in an order that all documents share, so
small sets are found as surely as large ones.

Documents whose registers agree in a whole band meet in a group. The
similarity estimated from all registers, corrected for chance agreement, drops
most false meetings; what is left is confirmed on the full shingle sets.

Groups can be very large, so their pairs never become rows. Documents with the
same set count once, and each first meets the smallest member of its groups.
Members that are close to it are settled: whatever they could be linked to is
near the smallest member too. The others, which may share no more than some
passages with it, meet again around the smallest of them, until no group has
two left. This joins nearly all copies; the few left over are then compared
with everything they could be linked to. Both run in blocks inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.graph import connected_components
from ordermill.llm.words import WordHashes, mix, sequence_hashes
from ordermill.session import small_batches, stored

# At a similarity of 0.8 a pair misses every band with a chance of one in two million.
BANDS, BAND_ROWS = 48, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
# Estimates vary by 0.024 at 0.8, so a pair this far below the threshold is a false meeting.
ESTIMATE_MARGIN = 0.15
# What two estimates of one document may differ by beyond the true distance.
SETTLED_MARGIN = 0.1
# The estimate of smaller sets varies more; they go to the full comparison directly.
SMALL_SET = 64

# Texts on either side of a block in which left-over documents are compared.
BLOCK_TEXTS = 256
# Sketches in each of the two blocks that a task compares.
BLOCK_SKETCHES = 1024

_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_low", pa.int64()),
                     ("set_high", pa.int64()), ("registers", pa.binary())])


def shingle_set(text: str | None, width: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; with fewer words the whole text is one run."""
    hashes = words.of((text or "").encode().lower().split())
    return np.unique(sequence_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


@cache
def _borrowing_order() -> np.ndarray:
    """For each bucket, the order in which it looks for a filled one."""
    return np.random.default_rng(71).permuted(np.tile(np.arange(REGISTERS, dtype=np.int16), (REGISTERS, 1)), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One register for each bucket: leading zeros of its smallest hash, then the mantissa's first bits."""
    # Buckets follow the top bits, so the smallest hash of each comes first in the sorted set.
    scaled = (shingles >> np.uint64(32)) * np.uint64(REGISTERS)
    buckets = (scaled >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(buckets, return_index=True)
    value = ((scaled[first] & np.uint64(0xFFFFFFFF)) << np.uint64(20) | shingles[first] & np.uint64(0xFFFFF)) + np.uint64(1)
    mantissa, exponent = np.frexp(value.astype(np.float64))
    own = (53 - exponent) << MANTISSA_BITS | ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    registers = np.empty(REGISTERS, np.uint16)
    registers[filled] = own
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        registers[empty] = own[np.argmin(_borrowing_order()[np.ix_(empty, filled)], axis=1)]
    return registers


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less those expected to agree by chance."""
    agree = (left == right).mean(axis=1)
    # Expected chance agreement of HyperMinHash registers for sets of these sizes.
    ratio = left_size / right_size
    chance = 0.16991948715973909 * 4 * ratio / (1 + ratio) ** 2 / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the registers (null for an empty set) of each document."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), width, words)
                low, high = (int(part.sum(dtype=np.uint64).view(np.int64))
                             for part in (shingles * np.uint64(0x9FB21C651E98DF25), mix(~shingles)))
                rows.append((doc_id, len(shingles), low, high, sketch(shingles).tobytes() if len(shingles) else None))
            yield pa.RecordBatch.from_pydict(dict(zip(_SKETCH.names, zip(*rows) if rows else [[]] * 5)), _SKETCH)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_low long, set_high long, registers binary")


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, REGISTERS)


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(registers: pa.Array) -> pa.Array:
    """One key for each band of the registers."""
    bands = _matrix(registers).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))


def _judged(hub: np.ndarray, other: np.ndarray, hub_size: np.ndarray, size: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Whether each pair may reach the threshold, is similar at all, and settles the other document."""
    estimate = estimated_similarity(hub, other, hub_size, size)
    small = np.minimum(hub_size, size) < SMALL_SET
    least = threshold ** 2 - ESTIMATE_MARGIN
    # Sets whose sizes differ too much cannot reach the threshold.
    fits = np.minimum(hub_size, size) >= threshold * np.maximum(hub_size, size)
    # Distances add up at most: a link of a settled document is similar to the hub as well.
    settled = (hub_size < SMALL_SET) | ~small & (estimate >= least + 1 - threshold + SETTLED_MARGIN)
    return [fits & (small | (estimate >= threshold - ESTIMATE_MARGIN)), small | (estimate >= least), settled]


def _estimated(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` that are similar at all, with ``likely`` and ``settled`` (see `_judged`)."""
    @F.arrow_udf("likely boolean, similar boolean, settled boolean")
    def judge(left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array) -> pa.Array:
        sizes = [size.to_numpy(zero_copy_only=False) for size in (left_size, right_size)]
        return pa.StructArray.from_arrays([pa.array(x) for x in _judged(_matrix(left), _matrix(right), *sizes, threshold)],
                                          names=["likely", "similar", "settled"])

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("registers").alias(f"registers_{side}"),
                                       F.col("n_shingles").alias(f"size_{side}")), side)
    return (pairs.select("a", "b", judge("registers_a", "registers_b", "size_a", "size_b").alias("is"))
            .where("is.similar").select("a", "b", "is.likely", "is.settled"))


def _met_again(meetings: DataFrame, met: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b``, ``likely`` among the members of each band group that its smallest member did not settle.

    Large groups are dealt into blocks, and every two blocks meet in a task, so
    any two members do. Only pairs that are needed leave it.
    """
    left = stored(meetings.join(met.where("settled").select("a", "b"), ["a", "b"], "left_anti").select("band", "b"), "unsettled")
    # Many bands bring the same members together; one of them is enough.
    groups = (left.groupBy("band").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(b))").alias("members")).where("n > 1")
              .groupBy("n", "members").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int")
    dealt = (left.join(groups, "band")
             .select("band", "b", blocks.alias("blocks"), F.pmod(F.xxhash64("b"), blocks).cast("int").alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own != other or blocks = 1")
             .select("band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), F.col("b").alias("set_id"))
             .join(sets, "set_id"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("set_id")
        nodes, sizes, registers = block["set_id"].to_numpy(), block["n_shingles"].to_numpy(), _matrix(block["registers"])
        found = [(nodes[:0], nodes[:0], np.zeros(0, bool))]
        while len(nodes) > 1:
            hub, nodes = nodes[0], nodes[1:]
            likely, similar, settled = _judged(registers[:1], registers[1:], sizes[:1], sizes[1:], threshold)
            kept = similar if settled.any() else likely
            found.append((np.full(kept.sum(), hub), nodes[kept], likely[kept]))
            nodes, sizes, registers = nodes[~settled], sizes[1:][~settled], registers[1:][~settled]
        return pa.table(dict(zip(("a", "b", "likely"), map(np.concatenate, zip(*found)))))

    return dealt.groupBy("band", "row", "column").applyInArrow(compare, "a long, b long, likely boolean").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    @F.arrow_udf(T.BooleanType())
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = WordHashes()
        for lefts, rights in batches:
            verdicts = []
            for left, right in zip(lefts, rights):
                left, right = (shingle_set(text.as_py(), width, words) for text in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                verdicts.append(100 * common >= percent * (len(left) + len(right) - common))
            yield pa.array(verdicts)

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(similar("text_a", "text_b")).select("a", "b")


def _links_between_parts(clusters: DataFrame, parts: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between nodes of one cluster that lie in different parts.

    Only nodes outside the largest part of their cluster are compared, each
    with the whole cluster. Both sides come in blocks, so a task holds at most
    a few hundred texts of a cluster at a time, and only true links leave it.
    """
    nodes = clusters.join(parts.withColumnRenamed("component", "part"), "node", "left").select(
        F.col("component").alias("cluster"), "node", F.coalesce("part", "node").alias("part"))
    sizes = nodes.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    largest = stored(sizes.groupBy("cluster").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.sum("n").alias("all"),
                                                  (F.sum("n") - F.max("n")).alias("others"))
                     .where("others > 0"), "open_clusters")

    def blocks(number: str) -> Column:
        return F.ceil(F.col(number) / BLOCK_TEXTS).cast("int")

    def own(number: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), blocks(number)).cast("int"))

    def every(number: str) -> Column:
        return F.sequence(F.lit(0), blocks(number) - 1)

    open_nodes = nodes.join(largest, "cluster")
    asked = open_nodes.where("part != main").select("cluster", "node", "part", F.lit(True).alias("asks"),
                                                    own("others").alias("rows"), every("all").alias("columns"))
    met = open_nodes.select("cluster", "node", "part", F.lit(False).alias("asks"), every("others").alias("rows"),
                            own("all").alias("columns"))
    dealt = (asked.union(met).join(texts, F.col("node") == F.col("set_id"))
             .withColumn("row", F.explode("rows")).withColumn("column", F.explode("columns"))
             .select("cluster", "row", "column", "asks", "node", "part", "text"))

    def compare(block: pa.Table) -> pa.Table:
        words = WordHashes()
        asks, nodes, parts = (block[name].to_numpy() for name in ("asks", "node", "part"))
        sets = [shingle_set(text.as_py(), width, words) for text in block["text"]]
        others = np.flatnonzero(~asks)
        size = np.array([len(shingles) for shingles in sets])
        # Shingles as places in the block's vocabulary: common ones are then counted by look-up.
        vocabulary, places = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(size[others])[:-1]))
        found = []
        for i in np.flatnonzero(asks):
            at = np.minimum(np.searchsorted(vocabulary, sets[i]), len(vocabulary) - 1)
            held = np.zeros(len(vocabulary), np.int32)
            held[at[vocabulary[at] == sets[i]]] = 1
            common = np.add.reduceat(held[places], starts)
            linked = (100 * common >= percent * (size[i] + size[others] - common)) & (parts[others] != parts[i])
            found += [(nodes[i], node) for node in nodes[others[linked]]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("cluster", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked when ``percent`` of their joint shingles are common
    to both. A component is named after its smallest ``doc_id``, the only one
    that is kept. Null and empty texts are linked with nothing and kept.
    Texts that share a ``doc_id`` are linked through it.
    """
    with small_batches(docs.sparkSession):
        built = stored(sketches(docs, width), "sketches")
        same_set = ["set_low", "set_high", "n_shingles"]
        classes = stored(built.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("set_id")), "shingle_sets")
        members = built.drop("registers").join(classes, same_set, "left")
        sets = stored(built.join(classes, same_set).where("doc_id = set_id").select("set_id", "n_shingles", "registers")
                      .dropDuplicates(["set_id", "n_shingles"]), "set_registers")

        bands = sets.select("set_id", F.explode(band_keys("registers")).alias("band"))
        groups = stored(bands.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last"))
                        .where("a != last").drop("last"), "band_groups")
        meetings = stored(bands.join(groups, "band").where("set_id != a")
                          .select("band", "a", F.col("set_id").alias("b")), "meetings")
        met = stored(_estimated(meetings.select("a", "b").distinct(), sets, percent / 100), "met_pairs")
        # Pairs that are only similar matter around documents that settled others.
        near = met.where("not likely").join(met.where("settled").select("a").distinct(), "a", "left_semi")
        pairs = stored(met.where("likely").union(near).select("a", "b", "likely")
                       .union(_met_again(meetings, met, sets, percent / 100)).distinct(), "likely_pairs")
        clusters = stored(connected_components(pairs), "clusters")

        texts = stored(docs.select(F.col("doc_id").cast("long").alias("set_id"), "text")
                       .join(clusters.select(F.col("node").alias("set_id")), "set_id"), "met_texts")
        links = stored(_confirmed(pairs.where("likely"), texts, width, percent), "near_links")
        parts = stored(connected_components(links), "near_parts")
        more = _links_between_parts(clusters, parts, texts, width, percent)
        components = stored(connected_components(links.union(more)), "near_components")
    component = F.coalesce("component", "set_id", "doc_id")
    return members.join(components, members["set_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents over pairs of words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)
