"""From raw documents to training sequences: language check, deduplication, decontamination, redaction, packing.

Every stage takes (spark, docs, root) and returns a DataFrame; all but the last
return the columns of the documents. Further columns pass through untouched.
Rows without a ``doc_id`` are never dropped as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontamination, language, near_duplicates, packing, secrets
from ordermill.session import small_batches, stored


def _written(docs: DataFrame, label: str) -> DataFrame:
    """The stored rows of a stage, whose texts pass through Python workers in small batches.

    Each such copy of the documents stays on disk, so only stages that need one make one.
    """
    with small_batches(docs.sparkSession):
        return stored(docs, label, "zstd")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or hold no letter go.

    Without any labelled document to learn from, all other texts stay.
    """
    prototypes = language.train_on_documents(docs)
    if not prototypes:
        return _written(docs.where(F.col("text").rlike(r"\p{L}")), "identified")
    return _written(docs.where(language.identify(F.col("text"), prototypes)["lang"] != language.UNKNOWN), "identified")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Near-duplicates over five words go, except for the document with the smallest id of each group."""
    found = near_duplicates.near_duplicates(docs, width=5, percent=80)
    copies = stored(found.where(~F.col("kept")).select("doc_id"), "near_duplicates")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that consist of benchmark passages to a twentieth or more go."""
    passages = decontamination.find_passages(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.where(~decontamination.is_contaminated(passages))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents stay; credentials in them are replaced, and ``n_chars`` follows the new text."""
    redacted = "redacted"
    while redacted in docs.columns:
        redacted += "_"
    changed = docs.withColumn(redacted, secrets.redact_secrets(F.col("text")))
    n_chars = F.when(F.col(redacted) != F.col("text"), F.length(redacted)).otherwise(F.col("n_chars"))
    values = {"text": F.col(redacted), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return _written(changed.select(*(values.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns)), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token pieces of every document, ids included, with their places in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, root)
    return docs
