"""Predefined queries that run the operators over a whole corpus. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.corpus import Corpus, held_out
from barlytics.llm.decontamination import find_contamination
from barlytics.llm.encoding import Vocabulary
from barlytics.llm.language import fit_language_model, identify_languages
from barlytics.llm.near_duplicates import near_duplicate_classes
from barlytics.llm.packing import DocumentSplitter, split_documents, pack_best_fit
from barlytics.llm.pii import find_personal_data, fit_pii_model
from barlytics.llm.pii_patterns import PATTERNS
from barlytics.llm.token_counts import count_tokens
from barlytics.llm.token_files import read_token_files, write_token_files
from barlytics.llm.toxicity import fit_from_labels, score_toxicity
from barlytics.session import new_scratch_path

END_OF_DOCUMENT_ID = 2

# DuckDB SQL equivalent of `benchmark_contamination`.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, words[i:i + 9] AS phrase
    FROM texts, range(1, greatest(len(words) - 9, 1) + 1) AS positions(i)
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT text_no, size, unnest(range(1, len(words) - size + 2)) AS i,
        unnest([words[j:j + size - 1] FOR j IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT text_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT text_no, item_id, unnest(range(i, i + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.text_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.text_no = texts.text_no
WHERE NOT is_item
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = near_duplicate_classes(Corpus(spark, data_dir).documents())
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans. Training excludes held-out rows."""
    docs = Corpus(spark, data_dir).documents()
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _is_held_out(), "lang_pred", "score", "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes the text and labels of held-out rows."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents().select("doc_id", "text")
    model = fit_from_labels(
        docs.filter(~held_out()), corpus.labels().filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    corpus = Corpus(spark, data_dir)
    contamination = find_contamination(
        corpus.documents().select("doc_id", "text"), corpus.benchmark()
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = Corpus(spark, data_dir).documents().select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's sequence and offset."""
    return packing_manifest(Corpus(spark, data_dir).documents())


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed location of each document piece, with a checksum replacing its token ids."""
    pieces = split_documents(
        docs, DocumentSplitter(Vocabulary.read(), END_OF_DOCUMENT_ID)
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, keys=("doc_id", "piece", "ids_crc32"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed binary sequences, and read the files back."""
    output_dir = new_scratch_path(spark, "token-files")
    splitter = DocumentSplitter(
        Vocabulary.read(special_as_text=True), END_OF_DOCUMENT_ID
    )
    write_token_files(Corpus(spark, data_dir).documents(), output_dir, splitter)
    return read_token_files(spark, output_dir)[0]


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    docs = Corpus(spark, data_dir).documents().select("doc_id", "text")
    return count_tokens(docs, Vocabulary.read(special_as_text=True)).drop("text")


def _is_held_out() -> Column:
    return F.coalesce(held_out(), F.lit(False)).alias("held_out")
