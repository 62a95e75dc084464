"""Exact deduplication by splitting documents on ever longer runs of their leading bytes.

The documents of one length that start with the same bytes form a group. A document alone in
its group is unique. The others go on to the next round, which compares more bytes, until the
bytes compared cover the text. Texts are compared byte by byte, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents

#: Bytes compared in the first round, and how many times more in each later one.
FIRST_BYTES = 32
GROWTH = 16


def normalised(text: F.Column) -> F.Column:
    """The text in UTF-8 with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ").cast("binary")


def _groups(docs: DataFrame, id_col: str, text_col: str, carry: F.Column, keep_texts: bool) -> DataFrame:
    """(doc_id, text, carried, keep_id, group_size, kept) of every row; text is null unless keep_texts."""
    scratch = Scratch(docs.sparkSession)
    text = docs[text_col].cast("string")

    def keyed(rows: DataFrame, width: int) -> DataFrame:
        plain = rows.withColumn("plain", normalised(F.col("text")))
        return plain.select(*rows.columns, F.octet_length("plain").alias("size"), F.substring("plain", 1, width).alias("head"))

    def written(rows: DataFrame, live: F.Column, *columns) -> DataFrame:
        held = F.col("text") if keep_texts else F.when(live, F.col("text"))
        return scratch.write(rows.select("doc_id", "carried", held.alias("text"), live.alias("live"), *columns))

    # the first round only sets apart what is unique; later ones read a written table, whose
    # row numbers settle ties between repeated ids
    shared = keyed(docs.select(text.alias("text")), FIRST_BYTES).groupBy("size", "head").agg(F.count(F.lit(1)).alias("n"))
    rows = keyed(docs.select(docs[id_col].alias("doc_id"), text.alias("text"), carry.alias("carried")), FIRST_BYTES)
    joined = rows.join(shared.where("n > 1").hint("shuffle_hash"), ["size", "head"], "left")
    table = written(joined, F.col("n").isNotNull(), F.monotonically_increasing_id().alias("row"))
    alone = [F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    done = table.where("NOT live").select("doc_id", "text", "carried", *alone)

    width = FIRST_BYTES
    while not (live := table.where("live").select("doc_id", "text", "carried", "row")).isEmpty():
        width *= GROWTH
        rows = keyed(live, width)
        stays = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("stays")
        groups = rows.select("doc_id", "row", "size", "head").groupBy("size", "head").agg(stays, F.count(F.lit(1)).alias("group_size"))
        table = written(
            rows.join(groups.hint("shuffle_hash"), ["size", "head"]),
            (F.col("group_size") > 1) & (F.col("size") > width),
            "row",
            F.col("stays.doc_id").alias("keep_id"),
            "group_size",
            (F.col("stays.row") == F.col("row")).alias("kept"),
        )
        done = done.unionByName(table.where("NOT live").select(*done.columns))
    return done


def duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays, null ids last. Of repeated rows with
    that id exactly one stays. The digest is of the normalised text and only reported. Other
    columns of docs are ignored; an empty table gives no rows.

    Groups are counted with partial aggregation and joined back, so Spark splits a group that
    holds a large part of all rows over many tasks.
    """
    digest = F.sha2(normalised(docs[text_col].cast("string")), 256)
    found = _groups(docs, id_col, text_col, digest, keep_texts=False)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("carried").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one row of each group of equal texts, chosen as by `duplicate_groups`."""
    found = _groups(docs, id_col, text_col, F.struct(*[c for c in docs.columns if c != text_col], F.lit(0).alias("_")), keep_texts=True)
    columns = [F.col("text").alias(c) if c == text_col else F.col("carried")[c].alias(c) for c in docs.columns]
    return found.where("kept").select(*columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which of its copies stays, how many there are, and a digest of the text."""
    return duplicate_groups(read_documents(spark, data_dir))
