"""Operators on texts against plain Python over whole texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ordermill.llm import language, near_duplicates, quality_rules, secrets

WORD = re.compile("[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(df, expected) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_tokens_count_only_with_the_right_checksum():
    payload = "0123456789abcdefghijABCDEFGHIJ"  # made up
    token = f"ghp_{payload}{secrets.checksum_of(payload)}"
    assert [kind for *_, kind in secrets.secret_spans(f"see {token}.")] == ["github", "hex"]
    assert [kind for *_, kind in secrets.secret_spans(f"see {token[:-1]}~.")] == ["hex"]
    assert secrets.redacted(f"see {token}.", "-") == "see -."
    assert secrets.redacted(None, "-") is None


def test_near_copies_are_found_among_shared_passages(spark):
    # Made-up documents of common one-word passages, any two of them alike to two fifths; the last 200 are near copies.
    dice = random.Random(5)
    chosen = [[i for i in range(600) if dice.random() < 0.56] for _ in range(3000)]
    chosen += [sorted(dice.sample(own, round(0.82 * len(own)))) for own in chosen[-200:]]
    docs = spark.createDataFrame([(i, " ".join(f"passage{j}x0" for j in own)) for i, own in enumerate(chosen)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, width=1)
    same(got, [(i, len(own), i - 200 * (i >= 3000), i < 3000) for i, own in enumerate(chosen)])


def test_rules_find_what_makes_documents_bad(spark):
    rows = [(int(x > 70 and y < 20), (x + y) % 3 > 0, float(x), float(y)) for x in range(100) for y in range(60)]
    rules = quality_rules.learn_rules(spark.createDataFrame(rows, "bad int, grows boolean, x double, y double"), ["x", "y"])
    assert {(c.feature, c.at_least) for c in rules[0]} == {("x", True), ("y", False)}


def test_rare_languages_are_learned(spark):
    """Made-up languages: one has a thousand times the documents of the other."""
    common = [(i, f"la lora mila {'rola ' * (i % 5)}", "aa") for i in range(4000)]
    rare = [(10_000 + i, f"zwik tchu vzek {'kvutz ' * (i % 5)}", "zz") for i in range(4)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    assert set(language.train_on_documents(docs, limit=20)) == {"aa", "zz"}
