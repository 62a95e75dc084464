"""Word-level language identification: held-out accuracy, code switching, and odd texts."""

import itertools

import numpy as np
import pytest

from tripstar.llm.language import document_languages, fit_language_model, forward_backward, label_languages, train


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    emissions, moves = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    starts = np.array([[True], [False], [True], [False]])  # two chains of two words
    exact = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(emissions[t, 0, k] for t, k in enumerate(path)) + moves[path[0], path[1]] + moves[path[2], path[3]])
        for t, k in enumerate(path):
            exact[t, k] += weight
    got = forward_backward(emissions, starts, moves)[0][:, 0]
    assert np.allclose(got, exact / exact.sum(axis=1, keepdims=True))


def test_held_out_accuracy(spark, odd_dir):
    truth = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_languages(spark, odd_dir).collect()
    assert len(rows) == len(truth)
    assert all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, truth[r.doc_id][1] or "")))
    judged = [r for r in rows if r.held_out and truth[r.doc_id][0] and r.lang_pred != "und"]
    assert len(judged) > 100
    assert sum(r.lang_pred == truth[r.doc_id][0] for r in judged) >= 0.98 * len(judged)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_language_model(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_switched_text(spark, small_dir, model):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("n_chars > 2000").collect()
    words = {lang: next(d.text for d in docs if d.lang == lang).split()[:150] for lang in ("de", "fr")}
    mixed = " ".join(words["de"][:100] + words["fr"][:50])
    row = label_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert row.lang_pred == "de" and abs(row.score - 2 / 3) < 0.1


def test_odd_texts(spark, model):
    # made-up rows: nothing to read, one letter, a very long text, clashing columns
    texts = [None, "", "12 34 ½ ²", "a", "the " * 200_000, "the", "the"]
    docs = spark.createDataFrame([(t, 5, "x") for t in texts], "text string, score int, LANG_PRED string")
    rows = label_languages(docs, model).collect()
    assert [r.text for r in rows] == texts
    assert [(r.lang_pred, r.score) for r in rows[:3]] == [("und", 0.0)] * 3
    assert all(r.lang_pred in model.labels for r in rows[3:])
    assert label_languages(docs.limit(0), model).collect() == []


def test_too_few_labels():
    assert train([]).reader.label(["text"]) == (["und"], [0.0])
    assert train([("en", "some words")]).reader.label(["text", "1"]) == (["en", "und"], [1.0, 0.0])


def test_copies_do_not_fill_the_sample(spark, monkeypatch):
    # Made-up texts: 500 copies of one, and a few others of the language.
    seen = []
    monkeypatch.setattr("tripstar.llm.language.train", seen.extend)
    rows = [("en", "copy")] * 500 + [("en", f"text {i}") for i in range(40)] + [("de", "ein Text"), ("de", None), (None, "x")]
    fit_language_model(spark.createDataFrame(rows, "lang string, text string"), documents=30)
    assert len(seen) == len(set(seen)) == 31 and ("de", "ein Text") in seen


def test_long_runs_of_letters_are_read_whole(model):
    reader = model.reader
    long = "q" * 100 + "schen" * 40
    assert reader[long] >= 0 and long not in reader
    assert reader.label([long])[0] != reader.label(["q" * 100])[0] or (reader.rows[reader[long]] != reader.rows[reader["q" * 100]]).any()


def test_long_texts_are_weighed_in_blocks(model, monkeypatch):
    # made-up texts: two long ones, an empty one and a short one
    texts = ["the house und der Hund " * 9000, "", "le chat et la souris " * 5000, "the end"]
    whole = model.reader.label(texts)
    chains = []

    def noted(emissions, *rest):
        chains.append(emissions.shape[1])
        return forward_backward(emissions, *rest)

    monkeypatch.setattr("tripstar.llm.language.forward_backward", noted)
    monkeypatch.setattr("tripstar.llm.language.ROWS_AT_ONCE", 7, raising=False)
    labels, scores = model.reader.label(texts)
    assert max(chains) == 7 and len(chains) > 10
    assert labels == whole[0] and np.allclose(scores, whole[1])
