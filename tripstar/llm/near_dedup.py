"""Near-duplicate classes: weighted min-hash signatures, banding, and exact verification.

A document is its set of five-word shingles, weighted by how often each occurs. Every shingle
sends a stream of exponentially distributed arrivals, faster the more it weighs, to randomly
chosen places of the signature. The first arrival at a place wins it. Two documents agree on a
place with the probability that is their weighted similarity. Documents that agree on a whole
band of places meet in a bucket. A document that repeats shingles has a second signature, in
which all weigh the same, so that texts with the same passages meet however often each has them.

A bucket's members are first compared with a few central members, twice, so a group of near
copies becomes one class at a cost in proportion to its size. Where a bucket still holds several
classes, the members outside its largest class are then compared with all others. Odd sketches,
which bound from below how many shingles differ, rule out most pairs inside the join. Links are
accepted on the exact share of common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents
from tripstar.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_PLACES = 6
#: Central members of a bucket that the others are compared with in one round.
CENTRES = 4
#: 64-bit parts of a document's odd sketch.
SKETCH = [f"odd{i}" for i in range(8)]
#: Members on either side of the pairs that one task compares.
TILE = 2000
#: Words handled at once in a task; bounds its memory.
SLICE_WORDS = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, lengths: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, count) of each distinct shingle, sorted; words are hashes laid end to end.

    A document of fewer than `size` words has one shingle, one without words none. Shingles are
    32-bit numbers, distinct within a document but for rare collisions.
    """
    document = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))  # words to the document's end
    whole = np.repeat(lengths, lengths)
    hashed = np.zeros(len(words), np.uint64)
    for i, offset in enumerate(np.arange(1, min(size, len(words)) + 1, dtype=np.uint64) * _STEP):
        part = _mixed(words[i:] + offset)
        hashed[: len(words) - i] += np.where(left[: len(words) - i] > i, part, np.uint64(0))
    starts = (left >= size) | (left == whole)
    keys = np.sort((document[starts] << np.uint64(32)) | (_mixed(hashed[starts]) >> np.uint64(32)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    counts = np.diff(first, append=len(keys))
    return (keys[first] >> np.uint64(32)).astype(np.int64), keys[first] & np.uint64(0xFFFFFFFF), counts


def signatures(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, documents: int, places: int) -> np.ndarray:
    """The shingle that arrives first at each of `places` places, for each document.

    Streams stop as soon as they are later than the latest first arrival of their document.
    """
    earliest = np.full(documents * places, np.inf)
    winner = np.zeros(documents * places, np.uint64)
    time, state = np.zeros(len(shingle)), _mixed(shingle * _STEP)
    while len(shingle):
        state = state + _STEP
        drawn = _mixed(state)
        time = time - np.log1p(-(drawn >> np.uint64(11)).astype(float) * 2.0**-53) / weight
        at = document * places + ((_mixed(drawn) >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = shingle[won]
        latest = earliest.reshape(documents, places).max(axis=1)
        going = time < latest[document]
        document, shingle, weight, time, state = (x[going] for x in (document, shingle, weight, time, state))
    return winner.reshape(documents, places)


def band_keys(document: np.ndarray, shingle: np.ndarray, count: np.ndarray, documents: int, bands: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) of each bucket that a document is in, by document.

    Bands of the weighted and of the plain signature share their buckets, so a document without
    repeated shingles, whose signatures are the same, meets others by either.
    """

    def keys(won: np.ndarray) -> np.ndarray:
        place = np.arange(1, places + 1, dtype=np.uint64) * _STEP
        mixed = _mixed(won.reshape(-1, bands, places) + place).sum(axis=2, dtype=np.uint64)
        return _mixed(mixed + np.arange(bands, dtype=np.uint64) * _STEP)

    weighted = keys(signatures(document, shingle, 1 + np.log(count), documents, bands * places))
    plain = weighted.copy()
    repeating = np.bincount(document, count > 1, documents) > 0
    own = repeating[document]
    number = np.cumsum(repeating) - 1
    plain[repeating] = keys(signatures(number[document[own]], shingle[own], np.ones(own.sum()), int(repeating.sum()), bands * places))
    both = np.concatenate([weighted, plain], axis=1)
    held = np.concatenate([np.ones(weighted.shape, bool), plain != weighted], axis=1)
    held &= (np.bincount(document, minlength=documents) > 0)[:, None]
    return np.nonzero(held)[0], both[held]


def odd_sketches(document: np.ndarray, shingle: np.ndarray, documents: int) -> np.ndarray:
    """documents x len(SKETCH) integers: a bit is set when an odd number of shingles falls on it.

    Sets whose sketches differ in n bits differ in at least n shingles.
    """
    bits = 64 * len(SKETCH)
    at = document * bits + (_mixed(shingle + _STEP) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=documents * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(documents, bits), axis=1).view(np.int64)


def _word_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with their word hashes end to end and the number of words of each row."""
    words = batch.column("words")
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    hashes = words.flatten().to_numpy().view(np.uint64)
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_WORDS, "right")))
        yield batch.slice(start, stop - start), hashes[before : ends[stop - 1]], np.diff(ends[start:stop], prepend=before)
        start, before = stop, int(ends[stop - 1])


def sign_documents(docs: DataFrame, *, id_col: str, text_col: str, bands: int, band_places: int, words: int) -> DataFrame:
    """(doc_id, copy_a, copy_b, shingles, bands, odd0, odd1 ...) of each document.

    These are two digests of the word sequence, the shingle set, the band keys and the odd sketch.

    A document without words has no shingles and no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, lengths in _word_slices(batch):
                rows = len(lengths)
                document, shingle, count = shingles(hashes, lengths, words)
                member, keys = band_keys(document, shingle, count, rows, bands, band_places)
                position = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                copies = []
                for seed in (np.uint64(3), np.uint64(5)):
                    sums = np.concatenate([[0], np.cumsum(_mixed(hashes * seed + position.astype(np.uint64) * _STEP))]).astype(np.uint64)
                    copies.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                held = np.bincount(document, minlength=rows)
                full = np.concatenate([[0], np.cumsum(np.bincount(member, minlength=rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        *copies,
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(held)]).astype(np.int32), shingle.astype(np.uint32).view(np.int32)),
                        pa.ListArray.from_arrays(full, keys.view(np.int64)),
                        *map(pa.array, np.ascontiguousarray(odd_sketches(document, shingle, rows).T)),
                    ],
                    ["doc_id", "copy_a", "copy_b", "shingles", "bands", *SKETCH],
                )

    split = F.filter(F.split(F.coalesce(docs[text_col].cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    hashed = docs.select(docs[id_col].cast("long").alias("doc_id"), F.transform(split, lambda w: F.xxhash64(w)).alias("words"))
    sketch = ", ".join(f"{part} long" for part in SKETCH)
    return hashed.mapInArrow(sign, f"doc_id long, copy_a long, copy_b long, shingles array<int>, bands array<long>, {sketch}")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst, ...) whose shingle sets have at least this share in common."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    near = common >= similarity * (F.size("a") + F.size("b") - common)
    return pairs.join(left, "src").join(right, "dst").where(near).select(*pairs.columns)


#: A member's columns, and their names where it is the other side of a pair.
OTHER = {"node": "other_node", "held": "other_held", "class": "other_class"} | {part: f"other_{part}" for part in SKETCH}


def _with_centres(waiting: DataFrame, centres: int) -> tuple[DataFrame, DataFrame]:
    """Members beside their bucket's central ones, and the members that were no centres."""
    group = F.pmod(F.xxhash64("node"), F.lit(centres)).alias("group")
    chosen = waiting.groupBy("bucket", group).agg(F.max(F.struct("centrality", *OTHER)).alias("c"))
    centre = chosen.select("bucket", *[F.col("c")[name].alias(other) for name, other in OTHER.items()])
    rest = waiting.join(centre.select("bucket", F.col("other_node").alias("node")), ["bucket", "node"], "left_anti")
    return waiting.join(centre, "bucket").where("class <> other_class"), rest


def _with_all(waiting: DataFrame) -> DataFrame:
    """Members outside their bucket's largest class beside all others, in tiles of bounded size."""
    per_class = waiting.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("kin"))
    most = F.max(F.struct("kin", "class"))
    buckets = per_class.groupBy("bucket").agg(most["class"].alias("largest"), most["kin"].alias("kin"), F.sum("kin").alias("members"))
    sized = waiting.join(buckets, "bucket").withColumns({
        "rows": (F.floor((F.col("members") - F.col("kin")) / TILE) + 1).cast("int"),
        "columns": (F.floor(F.col("members") / TILE) + 1).cast("int"),
    })
    number = F.xxhash64("node")
    outside = sized.where("class <> largest").select(
        "bucket", "largest", *OTHER, F.pmod(number, "rows").cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
    )
    every = sized.select(
        "bucket", *[F.col(name).alias(other) for name, other in OTHER.items()],
        F.pmod(number, "columns").cast("int").alias("column"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
    )
    once = (F.col("other_class") == F.col("largest")) | (F.col("node") < F.col("other_node"))
    return outside.join(every, ["bucket", "row", "column"]).where((F.col("class") != F.col("other_class")) & once)


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, class) after links between classes; a class is named for its smallest node."""
    merged = connected_components(links)
    alone = merged.select("node", F.col("node").alias("class"))
    every = classes.unionByName(alone).distinct().withColumnRenamed("node", "member")
    joined = every.join(merged, every["class"] == merged["node"], "left")
    return joined.select(F.col("member").alias("node"), F.coalesce("component", "class").alias("class"))


def near_duplicate_classes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_places: int = BAND_PLACES,
    centres: int = CENTRES,
) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept.

    Documents are linked when the share of common shingles is at least `similarity`, and
    linked documents form a class. class_id is the smallest doc_id in the class, and exactly
    one row of each class is kept. Texts with the same words in the same order are copies and share
    a class. Documents without words share one class too. Null and repeated ids are allowed; other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    signed = sign_documents(docs, id_col=id_col, text_col=text_col, bands=bands, band_places=band_places, words=words)
    signed = scratch.write(signed.withColumn("row", F.monotonically_increasing_id()))

    # one node for all copies of a text
    copies = signed.groupBy("copy_a", "copy_b").agg(F.min("row").alias("node"))
    texts = signed.select("row", "doc_id", "copy_a", "copy_b").join(copies, ["copy_a", "copy_b"])
    texts = scratch.write(texts.select("row", "doc_id", "node"))
    originals = texts.where("row = node").select("node")
    keyed = signed.select(F.col("row").alias("node"), F.size("shingles").alias("held"), F.explode("bands").alias("bucket"))
    keyed = keyed.join(originals, "node", "left_semi")
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = scratch.write(keyed.join(shared, "bucket"))
    central = members.groupBy("node").agg(F.sum("members").alias("centrality"))
    sets = scratch.write(
        signed.select(F.col("row").alias("node"), "shingles", *SKETCH).join(central, "node", "left_semi")
    )
    scratch.drop(signed)

    waiting = members.join(central, "node").join(sets.select("node", *SKETCH), "node")
    waiting = scratch.write(waiting.select("bucket", "node", "held", "centrality", F.col("node").alias("class"), *SKETCH))
    classes = spark.createDataFrame([], "node long, class long")
    for last in (False, False, True):
        met, rest = (_with_all(waiting), None) if last else _with_centres(waiting, centres)
        # both follow from the similarity: sizes close together, and few shingles in one set only
        differing = sum(F.bit_count(F.col(part).bitwiseXOR(F.col(OTHER[part]))) for part in SKETCH)
        near = F.least("held", "other_held") >= similarity * F.greatest("held", "other_held")
        near = near & (differing * (1 + similarity) <= (1 - similarity) * (F.col("held") + F.col("other_held")) + 1e-6)
        first = F.col("node") < F.col("other_node")
        ends = [("src", "node", "other_node"), ("dst", "other_node", "node"), ("one", "class", "other_class"), ("two", "other_class", "class")]
        pairs = met.where(near).select(*[F.when(first, F.col(a)).otherwise(F.col(b)).alias(name) for name, a, b in ends])
        found = scratch.write(_verified(pairs.distinct(), sets, similarity).select(F.col("one").alias("src"), F.col("two").alias("dst")).distinct())
        if not found.isEmpty():
            classes = scratch.write(_merged(classes, found))
        if not last:
            # what remains matters where a bucket still holds several classes
            rest = rest.drop("class").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
            apart = rest.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
            waiting = scratch.write(rest.join(apart, "bucket", "left_semi").select(*waiting.columns))

    scratch.drop(sets)
    grouped = scratch.write(texts.join(classes, "node", "left").select("row", "doc_id", F.coalesce("class", "node").alias("class")))
    sizes = grouped.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return grouped.join(sizes, "class").select("doc_id", "class_id", "class_size", (F.col("row") == F.col("class")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """docs with one row of each class; ids play no part, so repeated and null ones are kept apart."""
    scratch = Scratch(docs.sparkSession)
    # written, since row numbers differ when rows are read anew
    rows = scratch.write(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")))
    classes = near_duplicate_classes(rows.select("_row", F.col("_doc")[text_col].alias("text")), id_col="_row")
    others = scratch.write(classes.where("NOT kept").select(F.col("doc_id").alias("_row")))
    return rows.join(others, "_row", "left_anti").select("_doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, on five-word shingles at a similarity of 0.8."""
    return near_duplicate_classes(read_documents(spark, data_dir))
