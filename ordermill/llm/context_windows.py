"""Packing of tokenised documents into training windows of several lengths.

Short documents need no long window. Documents are routed by length to tiers of
1024, 512, 256 and 128 tokens, and each tier is packed for itself, the longest first:

1. A piece longer than half a window opens one.
2. The longest pieces that still fit, which come from shorter tiers, fill the gap.
3. If none fits, the longest piece left is cut to fill it. In the longest tier
   a gap of a few tokens stays, as padding costs less than such a fragment.

Windows of one length form the groups of a training step. A group holds equally
many tokens whatever the window length, and windows are dealt to the groups by
the attention they cost, so no step waits long for its slowest worker.

Each task packs the documents it reads, some million tokens at a time. Tokens are
never shuffled, memory is bounded, and a lost task is simply repeated.

Null and empty texts are one token, the end mark. Repeated rows are packed each
on their own. No more than one window of each such batch is left unfilled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOWS = (1024, 512, 256, 128)
END_OF_DOCUMENT = 0
# Gaps shorter than this are padded in the longest windows.
LEAST_FRAGMENT = 16
# Tokens a task packs at a time, and tokens of one training step.
BATCH_TOKENS = 1 << 22
STEP_TOKENS = 1 << 16

# How the byte-level vocabulary cuts a text into words before it joins their bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Piece = tuple[int, int, int]  # document, first token, number of tokens

_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())])
_WINDOW = pa.schema([("sequence_id", pa.int64()), ("window", pa.int32()), ("step_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE))])


class ByteTokenizer:
    """The ids that a byte-level BPE file of `tokenizers` gives, from the faster `tiktoken`."""

    def __init__(self, path: str):
        self.plain = Tokenizer.from_file(path)
        # Such files write each byte as a character: printable ones as themselves, the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        special = {token.content: i for i, token in self.plain.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.plain.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its pattern gives up on very long runs of white space.
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def plan_windows(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[list[Piece]]:
    """Windows' contents for documents of at most ``windows[0]`` tokens each, as pieces of the numbered documents."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    present = 0  # Bit n is set while a piece of n tokens waits.
    for document, length in enumerate(lengths):
        waiting[length].append((document, 0, length))
        present |= 1 << length

    def take(length: int) -> Piece:
        nonlocal present
        piece = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
        return piece

    planned = []
    for window, shorter in zip(windows, [*windows[1:], 0]):
        while present >> shorter + 1:
            content, room = [], window
            while room and present:
                fitting = (present & (2 << room) - 1).bit_length() - 1
                if fitting > 0:
                    content.append(take(fitting))
                    room -= fitting
                elif window == windows[0] and room < LEAST_FRAGMENT:
                    break
                else:
                    document, start, length = take(present.bit_length() - 1)
                    content.append((document, start, room))
                    waiting[length - room].append((document, start + room, length - room))
                    present |= 1 << length - room
                    room = 0
            planned.append(content)
    return planned


def _steps(contents: list[list[Piece]], sizes: list[int]) -> list[int]:
    """A step for each window: those of one length, dealt evenly by the attention they cost."""
    steps, by_size, used = [0] * len(contents), defaultdict(list), 0
    for i, size in enumerate(sizes):
        by_size[size].append(i)
    for size, own in by_size.items():
        number = -(-len(own) * size // STEP_TOKENS)
        own.sort(key=lambda i: sum(length * length for _, _, length in contents[i]))
        for nth, i in enumerate(own):
            steps[i] = used + nth % number
        used += number
    return steps


def packed_windows(docs: DataFrame, tokenizer: str | None = None, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """All documents in training windows: ``sequence_id``, ``window``, ``step_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian 32-bit integers without padding; ``window`` is the
    length they are padded to. ``pieces`` say which tokens of which document they
    are. ``windows`` are powers of two, the longest first. The tokenizer file is by
    default ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    longest = windows[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, sequence, step = _tokenizer(tokenizer), np.array([END_OF_DOCUMENT], np.uint32), 0, 0
        first_id = TaskContext.get().partitionId() << 40

        def windows_of(held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
            nonlocal sequence, step
            # Whole windows of long documents stand alone; what is left over is planned.
            rest = [len(ids) % longest for _, ids in held]
            contents = [[(i, at, longest)] for i, (_, ids) in enumerate(held) for at in range(0, len(ids) - longest + 1, longest)]
            short = [i for i, length in enumerate(rest) if length]
            contents += [[(short[i], len(held[short[i]][1]) - rest[short[i]] + start, length) for i, start, length in content]
                         for content in plan_windows([rest[i] for i in short], windows)]
            totals = [sum(length for _, _, length in content) for content in contents]
            sizes = [total if total in windows else longest for total in totals]
            rows = []
            for content, size, own_step in zip(contents, sizes, own_steps := _steps(contents, sizes)):
                offset, pieces, ids = 0, [], []
                for i, start, length in content:
                    doc_id, tokens = held[i]
                    pieces.append({"doc_id": doc_id, "start": start, "length": length, "offset": offset, "doc_tokens": len(tokens)})
                    ids.append(tokens[start:start + length])
                    offset += length
                rows.append((first_id + sequence, size, first_id + step + own_step, np.concatenate(ids).astype("<u4").tobytes(), pieces))
                sequence += 1
            step += max(own_steps, default=-1) + 1
            return pa.RecordBatch.from_pydict(dict(zip(_WINDOW.names, zip(*rows) if rows else [[]] * 5)), _WINDOW)

        held, n_tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, np.append(encode(text.as_py() or ""), end)))
                n_tokens += len(held[-1][1])
                if n_tokens >= BATCH_TOKENS:
                    yield windows_of(held)
                    held, n_tokens = [], 0
        yield windows_of(held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "sequence_id long, window int, step_id long, ids binary, "
              "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>")


def document_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in windows of up to 1024 tokens, with checksums of its tokens."""
    def with_checksum(piece: Column) -> Column:
        start, length = (piece[name].cast("int") * 4 for name in ("offset", "length"))
        return piece.withField("ids_crc32", F.crc32(F.substr("ids", start + 1, length)))

    sequences = packed_windows(spark.read.parquet(f"{root}/documents.parquet"))
    return sequences.select("sequence_id", "window", "step_id", F.inline(F.transform("pieces", with_checksum))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id")
