"""From raw documents to training tokens: filter by language, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return only the ``documents`` columns, and
empty input produces empty output. Stages exchange data only through Parquet, so a failed run can
resume from the last completed stage.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe
from candlemill.llm.corpus import DOCUMENT_COLUMNS, read
from candlemill.llm.jaccard import drop_near_duplicates
from candlemill.llm.jobs import load_vocabulary, build_training_mix
from candlemill.llm.language import fit_language_profiles, identify_language
from candlemill.llm.line_chunks import remove_repeated_chunks
from candlemill.session import build_session, intermediates, new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an unknown language, and set ``lang`` to the prediction.

    Language profiles are fitted on rows that have a ``lang``. If there are none, every document
    containing a letter passes through unchanged. Each row is classified independently.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_language(docs, profiles, keep=DOCUMENT_COLUMNS)
    return (
        predictions_df.filter("accepted")
        .withColumn("lang", F.col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line chunks and drop documents that lose all their lines.

    Identical rows are deduplicated. Rows with null or empty text, or no ID, are left unchanged.
    """
    deduped_df = remove_repeated_chunks(docs, keep=DOCUMENT_COLUMNS)
    num_removed = F.col("n_removed_lines")
    return _to_document_schema(
        deduped_df.filter((num_removed == 0) | (num_removed < F.col("n_lines")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near-duplicates.

    Near-duplicates are matched on five-word shingles with a Jaccard similarity threshold of 0.8.
    Identical rows are deduplicated. Rows with no words or no ID are always retained.
    """
    return drop_near_duplicates(docs, 5, 0.8, keep=DOCUMENT_COLUMNS).select(
        *DOCUMENT_COLUMNS
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to match the training mix, returning each zero, one or two times.

    Rows are ordered by the mix schedule, so every file preserves the source proportions. The last
    document sampled from a source is truncated to meet that source's target. A null source is
    treated as a separate source. Rows with no words or no ID are never sampled.
    """
    return _to_document_schema(build_training_mix(docs, keep=DOCUMENT_COLUMNS).texts())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` (empty for null text) and add a digest of the decoded text."""
    encoded_df = bpe.encode(
        docs, load_vocabulary(), ("doc_id", "lang", "source"), with_decoded=True
    )
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_dedup", remove_near_duplicates),
    ("mix_sources", resample_by_source_weights),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
