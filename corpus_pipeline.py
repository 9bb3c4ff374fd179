"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the previous stage's full output. All but
the last preserve the columns of `docs`. `data_dir` is the corpus directory, which contains the
labels and benchmark tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barlytics.llm.corpus import Corpus
from barlytics.llm.decontamination import drop_contaminated
from barlytics.llm.near_duplicates import drop_near_duplicates
from barlytics.llm.pii import fit_pii_model, redact_personal_data
from barlytics.llm.queries import packing_manifest
from barlytics.llm.toxicity import drop_toxic, fit_from_labels
from barlytics.session import build_session, materialize_as_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples, if any exist."""
    return drop_toxic(docs, fit_from_labels(docs, Corpus(spark, data_dir).labels()))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, data_dir).benchmark())


def without_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and leaving null texts unchanged."""
    return redact_personal_data(docs, fit_pii_model(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1024-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared folder."""
    docs = Corpus(spark, data_dir).documents()
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the pieces and their places, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
