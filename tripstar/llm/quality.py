"""Quality rules: text statistics, fixed limits, and outliers among documents of the same kind.

Documents are compared with others of their language and source. A minimum-covariance
estimate describes what most of them look like, without being pulled by the odd ones. A
document is rejected when its statistics lie far from that. Everything runs as Spark
expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents, without

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words

#: Documents that a language and source need for an estimate of their own; others are pooled.
LEAST_DOCUMENTS = 200
#: Documents that the spread of five statistics can be told from at all.
LEAST_COMPARED = 50
#: Share of documents that the estimate fits, and the steps in which it settles on them.
CORE_SHARE, STEPS = 0.75, 6
#: Squared distance from which a document is an outlier, where the median is that of 5
#: normally distributed values, 4.35. Beyond it lies less than one in a million of those.
OUTLIER = 40.0
MEDIAN = 4.35
#: Least standard deviation of each transformed statistic, for those that hardly vary.
LEAST_SPREAD = 0.25

_SPACE = "[\\x20\\x09-\\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of `window` words that occur more than once."""
    size = F.size(words)
    hashed = F.transform(F.sequence(F.lit(0), size - window), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            value = lambda i: F.get(s, i)["h"]
            again = lambda i: F.coalesce(value(i) == value(i - 1), F.lit(False)) | F.coalesce(value(i) == value(i + 1), F.lit(False))
            return F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 1), again), lambda i: F.get(s, i)["i"])

        start = F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last"))
        add = lambda seen, at: F.struct((seen["total"] + F.least(F.lit(window), at - seen["last"])).alias("total"), at.alias("last"))
        total = F.aggregate(F.sort_array(_let(ordered, repeats)), start, add, lambda seen: seen["total"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    return F.when(size > window, _let(hashed, covered)).otherwise(0)


def text_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """docs with the columns COUNTS, of the whole text; null counts as empty.

    Words part at ASCII white space. A duplicate line is one with a word that equals an earlier
    line. Columns with these names are replaced.
    """
    rest = without(docs, [*COUNTS, "_words"])
    text = F.coalesce(rest[text_col].cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = rest.withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": _let(F.col("_words"), lambda words: repeated_words(words)),
    }
    return split.select(*rest.columns, *[c.cast("long").alias(n) for n, c in counts.items()])


def fails_limits() -> Column:
    """Too few words, or most of them in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def transformed() -> list[Column]:
    """The statistics on scales on which ordinary documents spread evenly around their middle."""
    words = F.greatest("n_words", F.lit(1))
    percent = lambda name: F.log1p(100 * F.col(name) / words)
    return [F.log(words), 4 * F.log1p(F.col("word_chars") / words), percent("n_symbols"), percent("n_dup_lines"), percent("n_repeat_words")]


def robust_distances(rows: DataFrame, group: str, values: list[str]) -> DataFrame:
    """rows with `distance`: squared Mahalanobis distance from the core of the row's group.

    Starting from the rows nearest to the medians, the mean and covariance of the nearest
    CORE_SHARE of rows are taken again and again, which never raises the determinant.
    Distances are scaled so that the group's median is MEDIAN.
    """
    size = range(len(values))
    medians = rows.groupBy(group).agg(*[F.percentile_approx(v, 0.5).alias(f"m{i}") for i, v in enumerate(values)])
    start = F.lit(0.0)
    for i, v in enumerate(values):
        start = start + F.pow(F.col(v) - F.col(f"m{i}"), 2)
    placed = rows.join(medians, group).select(*rows.columns, start.alias("distance"))
    for _ in range(STEPS):
        limits = placed.groupBy(group).agg(F.percentile_approx("distance", CORE_SHARE).alias("_limit"))
        core = placed.join(limits, group).where(F.col("distance") <= F.col("_limit"))
        means = [F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]
        spreads = [F.covar_pop(values[i], values[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
        fitted = core.groupBy(group).agg(*means, *spreads)
        # the Cholesky factor of the covariance, whose inverse turns values into independent ones
        for i in size:
            for j in range(i + 1):
                left = F.col(f"c{i}{j}") + (LEAST_SPREAD**2 if i == j else 0.0)
                for k in range(j):
                    left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
                fitted = fitted.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l{j}{j}"))
        fitted = fitted.select(group, *[f"m{i}" for i in size], *[f"l{i}{j}" for i in size for j in range(i + 1)])
        whitened = rows.join(fitted, group)
        for i, v in enumerate(values):
            left = F.col(v) - F.col(f"m{i}")
            for k in range(i):
                left = left - F.col(f"l{i}{k}") * F.col(f"z{k}")
            whitened = whitened.withColumn(f"z{i}", left / F.col(f"l{i}{i}"))
        squares = F.lit(0.0)
        for i in size:
            squares = squares + F.col(f"z{i}") * F.col(f"z{i}")
        placed = Scratch(rows.sparkSession).write(whitened.select(*rows.columns, squares.alias("distance")))
    middle = placed.groupBy(group).agg(F.greatest(F.percentile_approx("distance", 0.5), F.lit(MEDIAN / 2)).alias("_middle"))
    return placed.join(middle, group).select(*rows.columns, (F.col("distance") * MEDIAN / F.col("_middle")).alias("distance"))


def judge_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least: int = LEAST_DOCUMENTS
) -> DataFrame:
    """One row per document: doc_id, the COUNTS, base_failed, distance and kept.

    Documents within the limits are compared with those of their language and source; null is
    a value like others. Pairs with fewer than `least` such documents are pooled, and a pool
    that is too small takes in the smallest of the other pairs. Only where fewer than
    LEAST_COMPARED documents of the whole table are within the limits is nothing more rejected.
    distance is null then, and for documents beyond the limits. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    own = F.to_json(F.struct(docs[lang_col].alias("lang"), docs[source_col].alias("source")))
    rows = text_statistics(docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), own.alias("own")))
    values = [f"v{i}" for i in range(len(transformed()))]
    rows = scratch.write(
        rows.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "own", *COUNTS, fails_limits().alias("base_failed"),
            *[c.alias(v) for c, v in zip(transformed(), values, strict=True)],
        )
    )
    passed = rows.where(~F.col("base_failed"))
    pairs = scratch.write(passed.groupBy("own").agg(F.count(F.lit(1)).alias("n")))
    large = pairs.where(F.col("n") >= least)
    pooled, total = pairs.agg(F.coalesce(F.sum(F.when(F.col("n") < least, F.col("n"))), F.lit(0)), F.sum("n")).first()
    smallest = large.orderBy("n", "own").first() if 0 < pooled < least else None
    if smallest:
        large = large.where(F.col("own") != smallest["own"])
    large = large.select("own", F.col("own").alias("kind"))
    grouped = passed.join(large, "own", "left").select("row", F.coalesce("kind", F.lit("")).alias("kind"), *values)
    if (total or 0) < LEAST_COMPARED:
        grouped = grouped.limit(0)
    judged = robust_distances(scratch.write(grouped), "kind", values)
    return rows.join(judged.select("row", "distance"), "row", "left").select(
        "doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= OUTLIER)).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return judge_documents(read_documents(spark, data_dir)).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
