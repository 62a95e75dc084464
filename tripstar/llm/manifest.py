"""A Merkle tree over a dataset, and versions of it in which some documents were changed.

Each source has a tree over its documents, and one tree stands over the sources. Blocks of
neighbouring leaves are built by tasks of their own; their tops are the leaves of the next,
far smaller table, until one node is left. A changed document gives a version of the tree
that shares every node but its own ancestors: within a block only those are copied, and
further up the version goes on through the nodes that all versions share.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import Scratch, read_documents
from tripstar.operators.keys import in_total_order, with_row_numbers
from tripstar.session import drop_checkpoint

#: Nodes under one parent, and by default the levels that one task builds over a block.
FAN = 3
HEIGHT = 7

#: The nodes beside one node, as texts of digests in order.
BESIDE = "struct<left:string,right:string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field_text(value: Column) -> Column:
    """A value that can't run into the next one: its length in bytes and itself, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def block_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A block's nodes and `height` levels above, or up to the root if the tree's `size` fits the block."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= FAN**height else len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors below the top."""
    out = []
    for level in levels[:-1]:
        first = place - place % FAN
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + FAN])))
        place //= FAN
    return out


def copied_top(beside: list[tuple[str, str]], changed: str) -> str:
    """The top of the version in which one node changed; only its ancestors are computed anew."""
    for left, right in beside:
        changed = digest(left + changed + right)
    return changed


def _leaf_blocks(table: pa.Table, height: int) -> pa.Table:
    """Each document's siblings within its block, and the block's top before and after its change."""
    table = table.sort_by("place")
    levels = block_levels(table["leaf"].to_pylist(), table["size"][0].as_py(), height)
    top = levels[-1][0]
    beside, tops = [], []
    for place, changed in enumerate(table["changed_leaf"].to_pylist()):
        around = siblings(levels, place)
        beside.append("".join(left + right for left, right in around))
        tops.append(top if changed is None else copied_top(around, changed))
    return table.select(["doc_id", "tree", "block", "leaf"]).append_column("beside", pa.array(beside, pa.string())).append_column(
        "top", pa.array([top] * len(tops), pa.string())
    ).append_column("changed_top", pa.array(tops, pa.string()))


def _node_blocks(table: pa.Table, height: int) -> pa.Table:
    """Each node's siblings on the way to the top of its block, and that top."""
    table = table.sort_by("place")
    levels = block_levels(table["node"].to_pylist(), table["size"][0].as_py(), height)
    path = [[{"left": a, "right": b} for a, b in siblings(levels, i)] for i in range(table.num_rows)]
    beside = pa.struct([("left", pa.string()), ("right", pa.string())])
    return table.select(["tree", "place", "block"]).append_column("path", pa.array(path, pa.list_(beside))).append_column(
        "top", pa.array([levels[-1][0]] * table.num_rows, pa.string())
    )


def _by_block(nodes: DataFrame, height: int) -> GroupedData:
    blocks = F.floor(F.col("place") / FAN**height).cast("long")
    return nodes.withColumn("block", blocks).groupBy("tree", "block")


def _fewer(sizes: DataFrame, height: int) -> DataFrame:
    """The sizes of the trees whose leaves are the tops of these trees' blocks."""
    return sizes.select("tree", F.ceil(F.col("size") / FAN**height).cast("long").alias("size"))


def _tops(built: DataFrame, fewer: DataFrame) -> DataFrame:
    """One node per block, placed among the blocks of its tree."""
    tops = built.groupBy("tree", "block").agg(F.first("top").alias("node"))
    return tops.join(fewer, "tree").select("tree", F.col("block").alias("place"), "size", "node")


def paths_to_roots(scratch: Scratch, nodes: DataFrame, sizes: DataFrame, largest: int, height: int) -> DataFrame:
    """(tree, place, path, root) of every node, given (tree, place, size, node) and (tree, size).

    Every round leaves one node for each block of a tree, so few rounds cover any number of nodes.
    """
    schema = f"tree long, place long, block long, path array<{BESIDE}>, top string"
    built = scratch.write(_by_block(nodes, height).applyInArrow(lambda table: _node_blocks(table, height), schema))
    if largest <= FAN**height:
        return built.select("tree", "place", "path", F.col("top").alias("root"))
    fewer = _fewer(sizes, height)
    above = paths_to_roots(scratch, _tops(built, fewer), fewer, -(-largest // FAN**height), height)
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), "root")
    return built.join(above, ["tree", "block"]).select("tree", "place", F.concat("path", "upper").alias("path"), "root")


def verify_changes(
    docs: DataFrame, doc_id: Column, source: Column, leaf: Column, changed_leaf: Column, height: int = HEIGHT
) -> DataFrame:
    """Each document's digests in the tree, and whether its changed version still leads to the root.

    Returns doc_id, leaf, subroot (the top of the source's tree), root, proof_sha256 (a digest of
    all nodes beside the way up), folded_root (the root of the version holding the changed leaf)
    and verified. `changed_leaf` is null where nothing changed. Documents of a source stand in
    the order of doc_id, nulls first, and those with one doc_id in that of their digests. Repeated
    rows each have a leaf. Documents without a source have a tree of their own, the
    first. An empty table gives no rows. Other columns of docs play no part.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(
        source.cast("string").alias("source"), doc_id.alias("doc_id"), leaf.alias("leaf"), changed_leaf.alias("changed_leaf")
    )
    placed = in_total_order(rows, [F.col(c) for c in rows.columns])
    numbered = scratch.write(with_row_numbers(placed, "num"))
    drop_checkpoint(placed)

    per_source = numbered.groupBy("source").agg(F.min("num").alias("first"), F.count(F.lit(1)).alias("size"))
    ranked = in_total_order(per_source, [F.col("first")])
    trees = scratch.write(with_row_numbers(ranked, "rank").withColumn("tree", F.col("rank") - 1))
    drop_checkpoint(ranked)
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    nodes = numbered.join(trees.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "tree", (F.col("num") - F.col("first")).alias("place"), "size", "leaf", "changed_leaf"
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, tree long, block long, leaf string, beside string, top string, changed_top string"
    leaves = scratch.write(_by_block(nodes, height).applyInArrow(lambda table: _leaf_blocks(table, height), schema))

    blocks = _fewer(trees, height)
    within = scratch.write(paths_to_roots(scratch, _tops(leaves, blocks), blocks, -(-largest // FAN**height), height))
    # the sources' tops are the leaves of one more tree
    subroots = within.where(F.col("place") == 0).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), F.col("root").alias("node")
    )
    over = paths_to_roots(scratch, subroots, subroots.select("tree", "size").distinct(), count, height).select(
        F.col("place").alias("tree"), F.col("path").alias("over"), F.col("root").alias("top_root")
    )
    upper = within.join(over, "tree").select(
        "tree",
        F.col("place").alias("block"),
        F.col("root").alias("subroot"),
        F.col("top_root").alias("root"),
        F.concat("path", "over").alias("path"),
    )
    higher = F.aggregate("path", F.lit(""), lambda text, step: F.concat(text, step["left"], step["right"]))
    folded = F.aggregate("path", F.col("changed_top"), lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))
    out = leaves.join(upper, ["tree", "block"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat("beside", higher), 256).alias("proof_sha256"), folded.alias("folded_root")
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which half of them lost their line ends."""
    docs = read_documents(spark, data_dir)
    others = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    without_lines = leaf_digest(*others, F.replace(docs["text"], F.lit("\n"), F.lit("")))
    damaged = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
    return verify_changes(
        docs, docs["doc_id"], docs["source"], leaf_digest(*others, docs["text"]), F.when(damaged, without_lines)
    )
