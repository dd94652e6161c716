"""Jobs that run each corpus operator on a corpus directory with production settings.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``. Jobs
report per-document counts and digests for auditing; call the operators directly to get the text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe
from candlemill.llm.corpus import fold_ascii_case, null_to_empty, read, with_membership
from candlemill.llm.cross_entropy import cross_entropy_difference
from candlemill.llm.exact_dedup import deduplicate
from candlemill.llm.jaccard import jaccard_join
from candlemill.llm.language import fit_language_profiles, identify_language
from candlemill.llm.line_chunks import remove_repeated_chunks
from candlemill.llm.mixing import Mixture, mix_sources, round_robin_weights
from candlemill.llm.quality import fit_quality_model, score_quality
from candlemill.llm.search import quantize, top_inner_products
from candlemill.llm.substrings import remove_repeated_substrings

TOKENIZER_FILE = "word_bpe_49k.json"


def score_document_quality(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, holding out one fifth of the labels from training."""
    docs = read(spark, source, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality_model(docs, read(spark, source, "labels").filter(~is_held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def compute_token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read(spark, source, "documents")
    encoded = bpe.encode(docs, load_vocabulary(tokenizer_dir), with_decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_target_similarity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's similarity to the high-quality, non-toxic set; lower is closer."""
    target = read(spark, source, "labels").filter(
        (F.col("quality") == 1) & (F.col("toxic") == 0)
    )
    docs = read(spark, source, "documents").select("doc_id", "text")
    return cross_entropy_difference(with_membership(docs, target, "is_target"))


def substring_removals(
    spark: SparkSession, source: str, min_words: int = 13
) -> DataFrame:
    """Remove substrings seen in earlier documents, and return word counts and a digest."""
    deduped = remove_repeated_substrings(
        read(spark, source, "documents"), min_words, keep_layout=False
    )
    digest = F.sha2(null_to_empty("text"), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components at 0.85 Jaccard similarity on 4-word shingles."""
    return jaccard_join(read(spark, source, "documents"), 4, 0.85, count_links=False)


def count_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's near duplicates at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard_join(read(spark, source, "documents"))


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, holding out one third of them from training."""
    docs = read(spark, source, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_mix_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words that ``build_training_mix`` samples from each document."""
    return build_training_mix(read(spark, source, "documents")).usage()


def nearest_embeddings(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours of every hundredth embedding by quantised inner product."""
    embeddings = read(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    result = deduplicate(spark, f"{source}/documents.parquet", fold_ascii_case)
    decisions = result.decisions(keep_largest_id=True)
    return decisions.drop("locator").withColumnRenamed("digest", "text_sha256")


def deduplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate line chunks, and return the remaining text with counts and a digest."""
    deduped = remove_repeated_chunks(read(spark, source, "documents"))
    return deduped.withColumn("text_sha256", F.sha2(null_to_empty("text"), 256))


def build_training_mix(docs: DataFrame, keep: tuple[str, ...] = ()) -> Mixture:
    """Mix to 150% of the corpus word count, with round-robin weights 5, 2, 1 and up to 2 epochs."""
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), total_share=1.5, most_epochs=2, keep=keep
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary(os.path.join(directory, TOKENIZER_FILE))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
