"""Packing of tokenised documents into sequences of fixed length, by linear grouping.

The number of pieces of each length says all that matters for the packing, and
there are at most ``capacity`` lengths, however many documents there are. The
plan is made from these counts:

1. Large pieces are sorted by length and dealt into groups of equal number;
   each is taken to be as long as the longest of its group.
2. With so few sizes left, full sequences are composed one pattern at a time:
   the longest size left, and the sizes that fill the rest best.
3. The real lengths take the places of the rounded ones.
4. Small pieces go, longest first, where they leave the least room.

Every piece then finds its sequence from its length and its rank among the
pieces of that length, and its tokens are brought there.

Null and empty texts are one token, the end mark. Repeated rows are packed
each on their own.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ordermill.session import small_batches, stored

CAPACITY = 2048
GROUPS = 200
# Pieces of at most this share of a sequence are small.
SMALL_SHARE = 8
_MARKS = string.punctuation.encode()
# Ids are stored and moved as little-endian 16-bit integers, which hold vocabularies of up to 65,536 entries.
ID_BYTES = 2
END_OF_DOCUMENT = bytes(ID_BYTES)
# Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 500_000

# Texts whose tokens leave a task together. Spark hands over up to 10,000 texts at once, whose tokens would fill its memory.
TEXTS_AT_ONCE = 256

Sequence = tuple[tuple[int, int], ...]  # (length, number of pieces of that length)


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class _WordTokens(dict):
    """word -> its ids as little-endian 16-bit integers.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in a row. It lower-cases, so words come with A-Z
    lowered. New words are frequent in large corpora: punctuation after
    a letter or digit is a piece of its own, and words of plain lower-case letters go
    to the vocabulary directly, which normalising would not change. A text that
    spells out a special token, in whatever case, goes to the tokenizer as it is.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text, body = word.decode(), word.rstrip(_MARKS)
        # Once normalised, some letters end in a mark.
        if body and body != word and unicodedata.normalize("NFC", text[len(body) - len(word) - 1]).lower()[-1].isalnum():
            value = self[body] + self[word[len(body):]]
        else:
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            value = struct.pack(f"<{len(ids)}H", *ids)
        self[word] = value
        return value

    def of(self, text: str | None) -> bytes:
        lowered = (text or "").encode().lower()
        if any(token in lowered for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        return b"".join(map(self.__getitem__, lowered.split()))


@cache
def _tokens(path: str) -> _WordTokens:
    return _WordTokens(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of at most ``capacity``: only longer documents are cut.

    ``part`` and ``nth`` number the pieces of each length within their task.
    ``ids`` holds the tokens as little-endian 16-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, part, step = _tokens(tokenizer), Counter(), TaskContext.get().partitionId(), ID_BYTES * capacity
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py()) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), step)):
                    own = ids[at:at + step]
                    length = len(own) // ID_BYTES
                    rows.append((doc_id, piece, at // ID_BYTES, length, part, seen[length], own))
                    seen[length] += 1
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows) if rows else [[]] * 7)), schema)
        # The worker lives on for other tasks, which may need the memory.
        words.clear()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, part int, nth long, ids binary")


def _groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Equal-number groups of the lengths, longest first; each is a list of [length, number]."""
    share, result, room = max(1, -(-sum(counts.values()) // groups)), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                result.append([])
                room = share
            taken = min(left, room)
            result[-1].append([length, taken])
            left, room = left - taken, room - taken
    return result


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """A pattern with the longest size left and those that fill the rest best: size's index -> number."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    # reached[k]: bit s is set if the first k items can add up to s.
    items, reached = [], [1]
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            items.append(i)
            reached.append((reached[-1] | reached[-1] << sizes[i]) & ((2 << room) - 1))
    pattern, total = Counter({first: 1}), reached[-1].bit_length() - 1
    for k in range(len(items), 0, -1):
        if not reached[k - 1] >> total & 1:
            pattern[items[k - 1]] += 1
            total -= sizes[items[k - 1]]
    return pattern


def _compose(groups: list[list[list[int]]], capacity: int) -> Iterator[tuple[Counter, int]]:
    """Sequences of large pieces: real lengths, and how many sequences look alike."""
    sizes, left = [group[0][0] for group in groups], [sum(n for _, n in group) for group in groups]
    while any(left):
        pattern = _fullest(sizes, left, capacity)
        copies = min(left[i] // n for i, n in pattern.items())
        for i, n in pattern.items():
            left[i] -= n * copies
        while copies:
            # As long as no group moves on to its next length, sequences look alike.
            alike = max(1, min(copies, *(groups[i][0][1] // n for i, n in pattern.items())))
            content = Counter()
            for i, n in pattern.items():
                need = n * alike
                while need:
                    taken = min(need, groups[i][0][1])
                    content[groups[i][0][0]] += taken // alike
                    groups[i][0][1] -= taken
                    need -= taken
                    if not groups[i][0][1]:
                        groups[i].pop(0)
            yield content, alike
            copies -= alike


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[Sequence, int]]:
    """Contents of all sequences, and how many have each, from the number of pieces of each length."""
    small = {length: n for length, n in counts.items() if length <= capacity // SMALL_SHARE}
    by_room: dict[int, list[tuple[Counter, int]]] = {}

    def put(content: Counter, copies: int) -> None:
        if copies:
            by_room.setdefault(capacity - sum(k * n for k, n in content.items()), []).append((content, copies))

    for content, copies in _compose(_groups({k: n for k, n in counts.items() if k not in small}, groups), capacity):
        put(content, copies)
    for length in sorted(small, reverse=True):
        left = small[length]
        for room in range(length, capacity):
            while left and by_room.get(room):
                content, copies = by_room[room].pop()
                each = room // length
                full = min(copies, left // each)
                put(content + Counter({length: each}), full)
                left -= full * each
                if full < copies and left:
                    put(content + Counter({length: left}), 1)
                    full, left = full + 1, 0
                put(content, copies - full)
            if not left:
                break
        each = capacity // length
        put(Counter({length: each}), left // each)
        if left % each:
            put(Counter({length: left % each}), 1)
    return [(tuple(sorted(content.items(), reverse=True)), copies)
            for room in sorted(by_room) for content, copies in by_room[room]]


def _places(plan: list[tuple[Sequence, int]]) -> np.ndarray:
    """Where ranks of each length go: length, first rank, pieces in a sequence, first sequence, offset there."""
    rows, rank, sequence = [], Counter(), 0
    for content, copies in plan:
        offset = 0
        for length, each in content:
            rows.append((length, rank[length], each, sequence, offset))
            rank[length] += each * copies
            offset += each * length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``. ``pieces`` is read twice, so it should come from stored files."""
    # Stored, so that Spark knows how few they are and need not shuffle the tokens to meet them.
    numbers = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece_counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    # One row for each length, of which there are at most `capacity`.
    counts = {row.length: row.n for row in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        row = places[np.searchsorted((places[:, 0] << 48) + places[:, 1], (length << 48) + rank, side="right") - 1]
        sequence, place = np.divmod(rank - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + place * length)],
                                          names=["sequence_id", "offset"])

    earlier = stored(numbers.select("part", "length", before.alias("before")), "earlier_pieces")
    ranked = (pieces.join(earlier, ["part", "length"])
              .withColumn("place", locate("length", F.col("before") + F.col("nth"))))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``sequence_id``, all its tokens as ``ids``, and its ``pieces`` in order; the tokenizer file is by default in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with small_batches(docs.sparkSession):
        cut = stored(tokenized_pieces(docs, tokenizer), "token_pieces", compression="zstd")
    placed = pack(cut)
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    return placed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places and the ``ids`` that the sequences hold there."""
    start, length = (F.col(name).cast("int") * ID_BYTES for name in ("offset", "length"))
    return packed_sequences(docs, tokenizer).select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", F.substr("ids", start + 1, length).alias("ids"), "sequence_id", "offset")


@F.arrow_udf(T.LongType())
def _checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of the ids as little-endian 32-bit integers."""
    return pa.array([crc32(np.frombuffer(own, "<u2").astype("<u4").tobytes()) for own in ids.to_pylist()], pa.int64())


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into as few sequences of 2048 tokens as the plan finds, with checksums of their tokens."""
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", _checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
