"""Shards of equal size by histogram sort.

Rows are put in order by a 128-bit position: a key column, and a second column
for rows of equal key. Splitters between shards are found by probing: every
pass counts the exact bytes and rows below each probe across all partitions,
and the next pass probes only between the two probes nearest to each wanted
boundary. Probing reads narrow columns only. When all splitters are within the
tolerance the whole rows are exchanged once and stored in their shards.

Shards are cut further into parts small enough for a task. The counts of the
last pass say how many rows lie before each part, so a row's slot in its shard
needs no task that sees the whole shard.

Rows with a null key come first. Rows equal in both columns stay together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.session import run_dir, stored

PROBES_PER_BOUNDARY = 31
PART_BYTES = 256 << 20


@dataclass(frozen=True)
class Cut:
    """A boundary in the order of rows, with the exact bytes and rows below it."""

    position: int
    size: int
    rows: int


def _positions(keys: pa.Array, ties: pa.Array) -> np.ndarray:
    """Sixteen bytes for each row that compare like (key, tie)."""
    pair = np.empty((len(keys), 2), ">u8")
    for column, values in enumerate((keys, ties)):
        signed = values.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        pair[:, column] = signed.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return pair.view("S16").ravel()


def _part_of(key: Column, tie: Column, boundaries: list[int]) -> Column:
    """How many boundaries lie at or below each row."""
    edges = np.array([b.to_bytes(16, "big") for b in boundaries], "S16")

    @F.arrow_udf("int")
    def place(keys: pa.Array, ties: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, _positions(keys, ties), side="right").astype(np.int32))

    return place(key.cast("long"), tie.cast("long"))


def _count_below(rows: DataFrame, key: Column, tie: Column, size: Column, probes: list[int]) -> list[Cut]:
    """Exact totals below each probe; one small row for each gap between probes reaches the driver."""
    counted = (rows.select(_part_of(key, tie, probes).alias("gap"), size.alias("size"))
               .groupBy("gap").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
    by_gap = {row["gap"]: row for row in counted}
    cuts, size_below, rows_below = [], 0, 0
    for gap, probe in enumerate(probes):
        if row := by_gap.get(gap):
            size_below, rows_below = size_below + row["size"], rows_below + row["rows"]
        cuts.append(Cut(probe, size_below, rows_below))
    return cuts


def find_splitters(rows: DataFrame, key: Column, tie: Column, size: Column, parts: int, tolerance: float) -> list[Cut]:
    """``parts - 1`` cuts whose sizes differ from equal shares by at most ``tolerance`` of a share, where rows allow."""
    total = rows.agg(F.sum(size), F.count("*")).first()
    below, above = Cut(0, 0, 0), Cut(1 << 128, total[0] or 0, total[1])
    wanted = [above.size * i / parts for i in range(1, parts)]
    allowed = tolerance * above.size / parts
    around = [(below, above)] * len(wanted)

    def nearest(i: int) -> Cut:
        return min(around[i], key=lambda cut: abs(cut.size - wanted[i]))

    while open_ := [i for i in range(len(wanted)) if abs(nearest(i).size - wanted[i]) > allowed
                    and around[i][1].position - around[i][0].position > 1]:
        probes = {low.position + (high.position - low.position) * step // (PROBES_PER_BOUNDARY + 1)
                  for low, high in {around[i] for i in open_} for step in range(1, PROBES_PER_BOUNDARY + 1)}
        for cut in _count_below(rows, key, tie, size, sorted(probes - {0})):
            for i in open_:
                low, high = around[i]
                if low.position < cut.position < high.position:
                    around[i] = (cut, high) if cut.size <= wanted[i] else (low, cut)
    return [nearest(i) for i in range(len(wanted))]


def shard_by_size(rows: DataFrame, key: str, tie: str, size: str, shards: int, tolerance: float = 0.001,
                  part_bytes: int = PART_BYTES, probed: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1, sizes near equal) and ``slot`` (0, 1, ... in each shard).

    ``probed`` holds the three columns of all rows (default: ``rows``). It is read once for each
    pass of the search, so it should come from stored files.
    """
    probed = rows if probed is None else probed
    at = [F.col(key), F.col(tie), F.col(size)]
    total = probed.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, -(-total // (shards * part_bytes)))
    cuts = find_splitters(probed, *at, shards * per_shard, tolerance)
    starts = [0, *(cut.rows for cut in cuts)]
    first_slots = [starts[i] - starts[i // per_shard * per_shard] for i in range(len(starts))]

    @F.arrow_udf("long")
    def first_slot(parts: pa.Array) -> pa.Array:
        return pa.array(np.array(first_slots, np.int64)[parts.to_numpy(zero_copy_only=False)])

    placed = rows.withColumn("part", _part_of(*at[:2], [cut.position for cut in cuts]))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy(*at[:2]))
    return (placed.withColumn("slot", first_slot("part") + in_part - 1)
            .withColumn("shard", F.floor(F.col("part") / per_shard).cast("int")).drop("part"))


def stored_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The whole rows of ``docs``, read from parquet files, in a folder for each ``shard`` and there in the order of ``slot``."""
    # A row's place in its file is the same in every read, however the files are split.
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    rows = docs.select("*", row.alias("_row"), size.alias("_size"))
    probed = stored(rows.select("doc_id", "_row", "_size"), "document_sizes")
    placed = shard_by_size(rows, "doc_id", "_row", "_size", shards, probed=probed).drop("_row", "_size")
    path = f"{run_dir(docs.sparkSession, 'shards')}/documents"
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Per document in the stored shards: size, checksum of the text, its shard and its place there; shard sizes are near equal."""
    text = F.coalesce("text", F.lit(""))
    return stored_shards(spark.read.parquet(f"{root}/documents.parquet"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
