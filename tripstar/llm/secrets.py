"""Scanning texts for secrets: known formats, and random strings told from ordinary words.

Two Markov models over character pairs are trained on labelled strings, one on random strings
and one on ordinary identifiers. A long token is a secret when it is far likelier under the
first. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import read_documents, without
from tripstar.llm.spans import apart_from, find_spans, listed, replaced

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}+"
#: Tokens that the models judge, if they hold a letter: plain numbers and rules of dashes are no keys.
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"

#: Characters the models know, with one more place for all others.
ALPHABET = "".join(map(chr, range(33, 127)))
#: A token is random when its log-likelihood ratio is at least this much in all.
LEAST_LOG_RATIO = 12.0
#: Without any digit it needs this much per character as well, which folder paths and class names don't reach.
LEAST_WITHOUT_DIGITS = 1.5
#: About how many documents lend their words and checksums to train the models.
SAMPLED_DOCUMENTS = 2000


def _place(character: Column) -> Column:
    code = F.ascii(character) - 33
    return F.when((code >= 0) & (code < len(ALPHABET)), code).otherwise(F.lit(len(ALPHABET)))


def labelled_strings(docs: DataFrame, *, text_col: str = "text", documents: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """(value, random): words of about `documents` documents, and as many strings random by make.

    The documents are those whose text's hash falls in the lowest part of all hashes, so each
    task picks its own.

    Checksums in hexadecimal and in base 64 look like keys do. Words of six or more characters
    are the ordinary identifiers, also joined in pairs as names in programs are.
    """
    text = docs.select(docs[text_col].cast("string").alias("text")).where("text IS NOT NULL")
    part = min(2**64, documents * 2**64 // max(text.count(), 1))
    text = text.where(F.xxhash64("text") <= part - 2**63 - 1)
    words = text.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{6,30}+"), F.lit(0))).alias("word")).distinct()
    digest = F.sha2("word", 256)
    keys = [digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 20))]
    names = [F.col("word"), F.concat_ws("_", "word", F.lower("word")), F.concat_ws("-", F.lower("word"), "word", F.lit("2024"))]
    labelled = [(value, True) for value in keys] + [(value, False) for value in names]
    pairs = F.array(*[F.struct(value.alias("value"), F.lit(random).alias("random")) for value, random in labelled])
    return words.select(F.inline(pairs))


def train_pair_ratios(strings: DataFrame) -> list[float]:
    """log(P(next | previous, random) / P(next | previous, ordinary)) for every pair of characters.

    With one added to every count, so a pair that neither sample holds says nothing.
    """
    size = len(ALPHABET) + 1
    pairs = strings.select("random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")).where("length(value) > 1")
    at = lambda offset: _place(F.substring("value", F.col("i") + offset, F.lit(1)))
    counted = pairs.groupBy("random", at(0).alias("before"), at(1).alias("after")).count().collect()
    counts = {(r["random"], r["before"], r["after"]): r["count"] for r in counted}
    totals = {(k, a): sum(counts.get((k, a, b), 0) for b in range(size)) + size for k in (True, False) for a in range(size)}
    probability = lambda k, a, b: (counts.get((k, a, b), 0) + 1) / totals[k, a]
    return [math.log(probability(True, a, b) / probability(False, a, b)) for a in range(size) for b in range(size)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string: random against ordinary."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    pair = lambda i: _place(F.substring(value, i, F.lit(1))) * (len(ALPHABET) + 1) + _place(F.substring(value, i + 1, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.get(table, pair(i)))


def looks_random(value: Column, ratios: list[float]) -> Column:
    """Whether a string is far likelier to be random than an ordinary identifier."""
    per_character = F.when(value.rlike("[0-9]"), 0.0).otherwise(LEAST_WITHOUT_DIGITS)
    return log_ratio(value, ratios) >= F.greatest(F.lit(LEAST_LOG_RATIO), per_character * F.length(value))


def base_secrets(text: Column) -> Column:
    """Spans of the known formats: assigned values of 6 or more characters, access keys, hex strings."""
    assigned = find_spans(text, ASSIGN, "assign", F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")))
    assigned = F.filter(assigned, lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 6)
    return F.concat(assigned, find_spans(text, ACCESS, "access", F.contains(text, F.lit("AKIA"))), find_spans(text, HEX, "hex"))


def find_secrets(docs: DataFrame, ratios: list[float], *, text_col: str = "text") -> DataFrame:
    """docs with `base` and `secrets`: the spans of known formats, and those with random strings added.

    Null counts as an empty text, which has no spans. Columns named base or secrets are replaced.
    """
    rest = without(docs, ["base", "secrets"])
    text = F.coalesce(rest[text_col].cast("string"), F.lit(""))
    tokens = F.filter(find_spans(text, TOKEN, "random"), lambda s: s["value"].rlike("[A-Za-z]"))
    found = rest.withColumn("base", base_secrets(text)).withColumn("secrets", apart_from(tokens, F.col("base")))
    random = F.filter("secrets", lambda s: looks_random(s["value"], ratios))
    return found.withColumn("secrets", F.concat("base", random))


def redact_secrets(docs: DataFrame, ratios: list[float], *, text_col: str = "text") -> DataFrame:
    """docs with each secret in the text replaced by its kind in brackets; null texts stay null.

    Columns named base or secrets are left out.
    """
    found = find_secrets(docs, ratios, text_col=text_col)
    text = F.when(F.size("secrets") > 0, replaced(F.col(text_col), F.col("secrets"))).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).select(*without(docs, ["base", "secrets"]).columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known format, and the places of all secrets."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, train_pair_ratios(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(F.col("base"), KINDS, by_start=True), 256).alias("base_sha256"),
        listed(F.col("secrets"), KINDS, by_start=True).alias("spans"),
    )
