"""Spelling variants, training windows and hard negatives against plain Python."""

import itertools
import os
import random
import re
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import context_windows, hard_negatives, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_spellings(texts, least_length=6, least_count=5):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def spelling_texts():
    dice, letters = random.Random(5), "abéÉßÿ×"
    words = ["".join(dice.choice(letters) for _ in range(dice.randint(5, 8))) for _ in range(60)]
    words += [w[:i] + dice.choice(letters) + w[i + 1:] for w in words for i in (0, len(w) - 1)]
    words += [w[:3] + w[4:] for w in words[:60]] + ["commmon", "common", "commonn", "komonn", "LONG" * 40, "long" * 39 + "lon"]
    texts = [" ".join(dice.choices(words[:1 + dice.randrange(len(words))], k=200)) for _ in range(30)]
    # Forms of forms: each word is five times as frequent as the one before.
    texts += ["letterxyz " * 5 + "letterxy-" * 25 + "letterx1" * 125 + "LETTER " * 625]
    return [None, "", " 12 ", *texts, texts[0], ("LONG" * 40 + " ") * 30 + ("long" * 39 + "lon ") * 6]


@pytest.mark.parametrize("filter_words", [1 << 24, 50])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    texts = spelling_texts()
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string").repartition(3)
    got = [tuple(row) for row in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_spellings(texts)
    assert any(root not in (word, form) for word, form, root, *_ in got)


@cache
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokens(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def test_fast_tokenizer_gives_the_plain_ids():
    encode = context_windows.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    dice = random.Random(3)
    signs = ["a", "B", " ", "\n", "\t", "'s", "'", "é", "É", "İ", "½", "!", "<|endoftext|>", "中", "\x85", "😀", "\x00", "1"]
    texts = ["".join(dice.choices(signs, k=12)) for _ in range(3000)] + [" " * 1_000_000 + "x", "a" * 100_000]
    for text in texts:
        assert encode(text).tolist() + [0] == tokens(text)


def test_planned_windows_waste_little():
    dice = random.Random(1)
    lengths = [min(1024, int(dice.lognormvariate(5.5, 1)) + 1) for _ in range(5000)]
    planned = context_windows.plan_windows(lengths)
    covered = sorted((document, start, length) for content in planned for document, start, length in content)
    for document, pieces in itertools.groupby(covered, key=lambda piece: piece[0]):
        end = 0
        for _, start, length in pieces:
            assert start == end and length > 0
            end += length
        assert end == lengths[document]
    totals = [sum(length for *_, length in content) for content in planned]
    padding = sum(0 if total in context_windows.WINDOWS else 1024 - total for total in totals)
    assert max(totals) <= 1024 and padding < 0.005 * sum(lengths)
    assert len(covered) < 1.1 * len(lengths)
    assert len({total for total in totals}) > 1


def test_steps_of_a_window_length_are_balanced():
    contents = [[(i, 0, 1024)] if i % 2 else [(i, 0, 24 + i), (i, 0, 1000 - i)] for i in range(640)]
    steps = context_windows._steps(contents, [1024] * 640)
    costs = Counter()
    for step, content in zip(steps, contents):
        costs[step] += sum(length * length for *_, length in content)
    assert sorted(Counter(steps).values()) == [64] * 10
    assert max(costs.values()) < 1.02 * min(costs.values())


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    index = hard_negatives.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def vector_rows():
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + dice.normal(size=8) * 0.7).round(1).tolist(), int(dice.integers(4)), "x") for i in range(700)]
    rows += [(1000 + i, rows[3][1], 1 + i % 2, "x") for i in range(80)]  # many equal vectors
    rows += [(2000, None, 1, "x"), (2001, [], 1, "x"), (2002, [1.0, 2.0], 1, "x"), (2003, [None] * 8, 1, "x"), (2004, [float("nan")] * 8, 1, "x"),
             (2005, [float("inf")] + [0.0] * 7, 2, "x"), (2006, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (2010, [0.0] * 8, 9, "x")]
    return rows + rows[:40]


def expected_negatives(rows, is_anchor):
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            kept[vec_id] = (label, np.floor(256 * np.array((vector + [0.0] * 8)[:8], np.float32).astype(float)).astype(int))
    found = set()
    for anchor in filter(is_anchor, kept):
        label, vector = kept[anchor]
        scores = sorted((-int(vector @ other), vec_id, own) for vec_id, (own, other) in kept.items() if vec_id != anchor)
        for positive, positive_id, _ in [row for row in scores if row[2] == label][:5]:
            fitting = [row for row in scores if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive][:5]
            found |= {(anchor, positive_id, rank, vec_id, -positive, -score) for rank, (score, vec_id, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("block_rows, turn_anchors, cells", [(4096, 1 << 15, 1 << 20), (16, 20, 256)])
def test_hard_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, block_rows, turn_anchors, cells):
    for name, value in {"BLOCK_ROWS": block_rows, "TURN_ANCHORS": turn_anchors, "CELLS": cells}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, vector string").repartition(4)
    got = [tuple(row) for row in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
