"""The corpus pipeline, stage by stage on documents with nulls."""

import corpus_pipeline
from tripstar.llm.frames import Scratch


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    scratch, counts = Scratch(spark), [docs.count()]
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = scratch.write(stage(spark, docs, odd_dir))
        assert after.dtypes == first.dtypes
        assert after.join(docs, "doc_id", "left_anti").isEmpty()
        docs = after
        counts.append(docs.count())
    # nearly all that has a text is in a known language; copies go, secrets stay as marks
    assert counts[0] - 40 <= counts[1] < counts[0]
    assert counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]
    assert docs.where("text LIKE '%[assign]%'").count() > 0
    assert docs.where("text RLIKE '[0-9a-f]{24}'").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == counts[4]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_documents_without_labels_stay(spark):
    # made-up rows, with a repeated one and a column whose name the stage also uses
    data = [(1, "some words", None, 5.0), (1, "some words", None, 5.0), (2, "12 34", None, None), (3, None, None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, score double")
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.dtypes == docs.dtypes and [r.doc_id for r in left.collect()] == [1, 1]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").collect() == []
