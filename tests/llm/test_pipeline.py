import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_sentences

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus. Documents 0-39 contain a fake toxic word; 30 of them are labelled."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = generate_sentences(rng, 25)
    texts = [
        generate_sentences(rng, 80) + " zwonk" * (doc_id < 40) for doc_id in range(300)
    ]
    texts += [
        texts[100],
        texts[101] + " Thanks.",
        f"{generate_sentences(rng, 50)} {question.upper()}",
    ]
    texts += [
        "Write to ada.lund@example.org, as Ada Lund asked.",
        None,
        generate_sentences(rng, 3000),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[200], (None, "no id", None, None, None)]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(300) if doc_id % 4]
    for name, data, schema in [
        ("documents", rows, CORPUS_SCHEMA),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", [(1, question)], "item_id long, text string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, corpus, encode, tmp_path):
    conflicting_columns = dict.fromkeys(
        ["score", "class_id", "n_hit", "spans", "count", "doc"], F.lit("x")
    )
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns(
        conflicting_columns
    )
    expected_ids = {*range(306), None}
    dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40), [300, 301], [302], []]
    ):
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs, expected_ids = spark.read.parquet(
            str(tmp_path / name)
        ), expected_ids - set(dropped_ids)
        assert {
            row.doc_id for row in docs.collect()
        } == expected_ids and docs.dtypes == dtypes
    rows_by_id = collect_by_id(docs)
    assert (rows_by_id[303].text, rows_by_id[303].n_chars) == (
        "Write to [EMAIL], as [NAME] asked.",
        34,
    )

    token_counts = (
        corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length").collect()
    )
    assert dict(token_counts) == {
        doc_id: len(encode(row.text)) + 1 for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, corpus, stage):
    assert (
        stage(spark, spark.createDataFrame([], CORPUS_SCHEMA), corpus).collect() == []
    )
