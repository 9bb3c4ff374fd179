from barlytics.llm.sampling import sampling_hash, sample_texts
from tests.llm.support import documents


def test_sample_returns_distinct_texts_with_lowest_hashes(spark):
    docs = documents(spark, [f"text {i}" for i in range(5000)] + ["copy"] * 5000)
    expected = (
        docs.select("text").distinct().orderBy(sampling_hash()).limit(300).collect()
    )
    assert sorted(sample_texts(docs.repartition(5), 300).collect()) == sorted(expected)


def test_sample_of_small_corpus_returns_all_non_null_texts(spark):
    assert sorted(sample_texts(documents(spark, ["a", None, ""]), 9).collect()) == [
        ("",),
        ("a",),
    ]
    assert sample_texts(documents(spark, []), 9).collect() == []
