"""The dataset tree against one built node by node in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripstar.llm.manifest import leaf_digest, verify_changes

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def climb(level, place):
    """The top of a list of nodes, and what is left and right of one of them on each level."""
    path = []
    while len(level) > 1:
        start = place // 3 * 3
        path.append(("".join(level[start:place]), "".join(level[place + 1 : start + 3])))
        level = [h(*level[i : i + 3]) for i in range(0, len(level), 3)]
        place //= 3
    return level[0], path


def expected(rows, changed):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0], leaf_of(r, r[4]), leaf_of(r, changed(r[4])) if r[4] else None))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(groups[s], key=lambda x: x[0]) for s in order}
    subroots = [climb([x[1] for x in trees[s]], 0)[0] for s in order]
    out = {}
    for k, s in enumerate(order):
        root, over = climb(subroots, k)
        for i, (doc_id, leaf, new) in enumerate(trees[s]):
            path = climb([x[1] for x in trees[s]], i)[1] + over
            node = new or leaf
            for left, right in path:
                node = h(left, node, right)
            out[doc_id] = (leaf, subroots[k], root, h(*[a + b for a, b in path]), node, node == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
def test_every_digest_matches_plain_python(spark, height):
    # Low blocks make a few rows fill several rounds of the distributed levels.
    sizes = {"web": 29, "böoks": 1, None: 4, "news": 9, "Z": 10}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [None, "", "one line", "a\nb\n", "ü\n" * 9][n % 5]
            rows.append((n * 7 % 101, source, None if n % 3 else "de", None if n % 4 else n, text, "extra"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    others = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    found = leaf_digest(*others, F.replace(docs["text"], F.lit("\n"), F.lit("")))
    got = verify_changes(
        docs, docs["doc_id"], docs["source"], leaf_digest(*others, docs["text"]), F.when(docs["text"] != "", found), height
    )
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows, lambda t: t.replace("\n", ""))


def test_empty_table_and_repeated_rows(spark):
    def check(docs):
        leaf = leaf_digest(docs["doc_id"], docs["text"])
        return verify_changes(docs, docs["doc_id"], docs["source"], leaf, F.lit(None).cast("string")).collect()

    assert check(spark.createDataFrame([], SCHEMA)) == []
    twice = check(spark.createDataFrame([(1, None, None, None, None, "x")] * 2, SCHEMA))
    leaf = h("1:1", "-")
    assert [(r["leaf"], r["root"], r["proof_sha256"], r["verified"]) for r in twice] == [(leaf, h(leaf, leaf), h(leaf), True)] * 2
