"""Finding personal data: known formats, and further identifiers learned from their contexts.

Addresses, phone and card numbers follow formats. They also seed a search for identifiers
without one: the words that stand before them are lexical patterns. A pattern is trusted by
how often an identifier follows it, over the whole corpus; an identifier is trusted by the
patterns that introduce it. The two scores are computed in turn until they settle; identifiers
found on the way lead to further patterns. Tokens that trusted patterns introduce are reported.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents
from tripstar.llm.spans import SPANS, apart_from, find_spans, listed, no_spans

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "context"]

# possessive, and anchored at the start of a run of its characters or the end of the last
# match, so that long runs without a match take linear time
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?=(?:[0-9][\x20-]?){16})[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: A token that may be an identifier: letters, digits and inner marks, four or more digits.
TOKEN = r"(?<![A-Za-z0-9])(?=(?:[A-Za-z./-]*+[0-9]){4})[A-Za-z0-9]++(?:[./-][A-Za-z0-9]++)*+"
LEAST_DIGITS = 4

#: The seeds that a pattern needs, the score from which it is trusted, and the rise in a round
#: up to which a score has settled.
LEAST_SEEDS = 5
TRUSTED = 0.5
SETTLED = 0.001


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit: every second one from the right doubled."""

    def weighed(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def base_personal_data(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card numbers and international phone numbers."""
    length = lambda s: F.length(_digits(s["value"]))
    emails = find_spans(text, EMAIL, "email", F.contains(text, F.lit("@")))
    ips = F.filter(find_spans(text, IP, "ip"), lambda s: s["value"].rlike(IP_PARTS))
    cards = F.filter(find_spans(text, CARD, "card"), lambda s: length(s).between(16, 19))
    cards = F.filter(cards, lambda s: passes_luhn(_digits(s["value"])))
    phones = F.filter(find_spans(text, PHONE, "phone", F.contains(text, F.lit("+"))), lambda s: length(s).between(8, 15))
    return F.concat(emails, ips, cards, phones)


def _word_before(before: Column) -> Column:
    """The last word before a span, in lower case; null if there is none close by."""
    word = F.lower(F.regexp_extract(before, r"(\S+)[\x20\x09-\x0D]+[^A-Za-z0-9]*$", 1))
    return F.nullif(word, F.lit(""))


def trusted_patterns(places: DataFrame, words: DataFrame) -> DataFrame:
    """(pattern): words that mostly stand before identifiers.

    places: (pattern, value, seed), one row per identifier or candidate in the texts; words:
    (word), every word of the texts. A pattern's score is the summed score of the values after
    it, over all its occurrences; a value's is the best score of its patterns, and 1 for seeds.
    Values that trusted patterns introduce count like seeds when further patterns are chosen.
    """
    scratch = Scratch(places.sparkSession)
    edges = places.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"))
    edges = scratch.write(edges)
    able = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_SEEDS)
    uses = words.groupBy(F.col("word").alias("pattern")).agg(F.count(F.lit(1)).alias("uses")).join(able.select("pattern"), "pattern")
    graph = scratch.write(edges.join(uses, "pattern"))

    # a value with one pattern has that pattern's score, which is therefore its score over the
    # other occurrences; only values that are seeds or have several patterns carry scores on
    alone = graph.groupBy("value").agg(F.count(F.lit(1)).alias("patterns"), F.max("seed").alias("known")).where("patterns = 1 AND NOT known")
    own = graph.join(alone, "value", "left_semi").groupBy("pattern").agg(F.sum("n").alias("own"))
    shared = graph.join(alone, "value", "left_anti").join(own, "pattern", "left")
    shared = scratch.write(shared.select("pattern", "value", "n", "seed", (F.col("uses") - F.coalesce("own", F.lit(0))).alias("others")))

    value_scores = shared.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    before = None
    while True:
        total, others = F.sum(F.col("n") * F.col("score")), F.max("others")
        trust = F.when(total >= others, 1.0).otherwise(total / others)
        found = F.count_if(F.col("score") >= TRUSTED)
        scores = shared.join(value_scores, "value").groupBy("pattern").agg(trust.alias("trust"), found.alias("found"))
        scores = scratch.write(scores.where(F.col("found") >= LEAST_SEEDS).select("pattern", "trust"))
        # scores only rise, and patterns are only added
        risen = scores
        if before is not None:
            last = before.withColumnRenamed("trust", "last")
            risen = scores.join(last, "pattern", "left").where(F.col("last").isNull() | (F.col("trust") > F.col("last") + SETTLED))
        if risen.isEmpty():
            return scores.where(F.col("trust") >= TRUSTED).select("pattern")
        before = scores
        best = F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))))
        value_scores = shared.join(scores, "pattern", "left").groupBy("value").agg(best.alias("score"))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, found): spans of known formats, and those of kind `context` with them.

    Null counts as an empty text, which has no spans. Every row gives a row, repeated and null
    ids included; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    based = texts.withColumn("base", base_personal_data(F.col("text")))
    tokens = F.filter(find_spans(F.col("text"), TOKEN, "context", F.col("text").rlike("[0-9]")), lambda s: F.length(_digits(s["value"])) >= LEAST_DIGITS)
    rows = scratch.write(
        based.select("doc_id", F.monotonically_increasing_id().alias("row"), "base", apart_from(tokens, F.col("base")).alias("tokens"))
    )
    place = lambda spans, seed: rows.select("row", F.explode(spans).alias("span"), F.lit(seed).alias("seed")).select(
        "row", _word_before(F.col("span.before")).alias("pattern"), F.col("span.value").alias("value"), "seed", "span"
    )
    words = texts.select(F.explode(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+")).alias("word"))
    candidates = place("tokens", False)
    patterns = trusted_patterns(place("base", True).unionByName(candidates).drop("row", "span"), words)
    hits = candidates.join(patterns, "pattern", "left_semi").groupBy("row").agg(F.collect_list("span").cast(SPANS).alias("hits"))
    return rows.join(hits, "row", "left").select("doc_id", "base", F.concat("base", F.coalesce("hits", no_spans())).alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each known format, and the places of all of it."""
    found = find_personal_data(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(F.col("base"), KINDS, by_start=False), 256).alias("base_sha256"),
        listed(F.col("found"), KINDS, by_start=False).alias("spans"),
    )
