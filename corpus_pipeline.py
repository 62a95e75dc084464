"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the columns
of `documents`; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.exact_dedup import drop_duplicates
from tripstar.llm.frames import Scratch, read_documents
from tripstar.llm.language import UNDETERMINED, fit_language_model, label_languages
from tripstar.llm.near_dedup import drop_near_duplicates
from tripstar.llm.packing import pack_documents
from tripstar.llm.secrets import labelled_strings, redact_secrets, train_pair_ratios

#: Share of a document's words that its language must have; a text in two languages passes.
LEAST_SHARE = 1 / 3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one or two known languages, labelled with the main one.

    Where no document has a label to learn from, those with letters stay as they are.
    """
    model = fit_language_model(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike("\\p{L}"))
    labelled = label_languages(docs, model)
    known = labelled.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SHARE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the kind of secret."""
    redacted = redact_secrets(docs, train_pair_ratios(labelled_strings(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in pieces, with the sequence and offset of each."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next reads it."""
    scratch = Scratch(spark)
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir))
    return docs
