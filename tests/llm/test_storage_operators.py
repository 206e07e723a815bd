"""Archives, shards, sequences and URL verdicts, and the pipeline over all stages."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import packing, sharding, url_filter
from ordermill.llm.fm_index import FmIndex


def test_many_parts_keep_slots_in_key_order(spark):
    rows = spark.range(1000).selectExpr("id % 7 as key", "id as tie", "10L as size")
    got = sharding.shard_by_size(rows, "key", "tie", "size", 3, part_bytes=500).orderBy("shard", "slot").collect()
    assert [(r.key, r.tie) for r in got] == sorted((i % 7, i) for i in range(1000))


def test_words_get_the_ids_of_the_plain_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words, dice = Tokenizer.from_file(path), packing._WordTokens(path), random.Random(5)
    signs = ["a", "B", " ", "\n", "'s", "'", "é", "É", "İ", "İ.", "½", "!", ".", "<|endoftext|>", "<|EndOfText|>", "中", "\x85", "1", "ß", "ﬁ", "\u0307", "ſ"]
    texts = ["".join(dice.choices(signs, k=8)) for _ in range(20_000)]
    texts += ["".join(chr(dice.randrange(33, 0x3000)) for _ in range(4)) + dice.choice(".!?,") for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(words.of(text), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def _assert_packed(rows) -> None:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


@pytest.mark.parametrize("lengths", [[5] * 7, [1], [10, 10, 6, 6, 4, 4], list(range(1, 11)) * 9])
@pytest.mark.parametrize("groups", [3, 200])
def test_plans_hold_every_piece_once(lengths, groups):
    counts = {length: lengths.count(length) for length in set(lengths)}
    plan, placed = packing.plan_sequences(counts, capacity=10, groups=groups), defaultdict(int)
    for content, copies in plan:
        assert copies > 0 and sum(length * n for length, n in content) <= 10
        for length, n in content:
            placed[length] += n * copies
    assert placed == counts
    assert groups == 3 or sum(copies for _, copies in plan) <= 1.05 * sum(lengths) / 10 + 1


def test_index_finds_every_occurrence():
    text = np.array([0, *np.random.default_rng(1).integers(1, 4, 500), 0, 1, 1, 1, 1, 1, 1, 0])
    index = FmIndex(text, 2)
    phrases = np.array([[1, 2, 1], [3, 3, 3], [1, 1, 1]])
    for phrase, start, end in zip(phrases, *index.search(phrases)):
        assert sorted(index.locate(np.arange(start, end))) == [i for i in range(len(text) - 2) if (text[i:i + 3] == phrase).all()]


def _in_order(literals: list[str], address: str) -> bool:
    """Whether the address holds all literals one after another."""
    at = 0
    for literal in literals:
        if (found := address.find(literal, at)) < 0:
            return False
        at = found + len(literal)
    return True


def test_url_patterns_cross_line_breaks(spark):
    pages = spark.createDataFrame([("http://a.net/x\ny/cgi-bin/z",), ("http://a.net/affiliate/1\n2/click/",), ("http://a.net/x\ny",)], "url string")
    index = url_filter.index_rules(url_filter.DEFAULT_RULES, {})
    judged = pages.select(url_filter.judge(F.col("url"), index).alias("judged")).collect()
    assert [row.judged.pattern for row in judged] == ["/cgi-bin/", "/affiliate/*/click/", None]
