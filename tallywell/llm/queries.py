"""Queries that run each corpus operator on a full table from a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.llm.backoff import score_by_backoff
from tallywell.llm.dataset import held_out, read_corpus_table, rotating_weights
from tallywell.llm.decontamination import find_contamination
from tallywell.llm.embedding_dedup import group_similar_vectors
from tallywell.llm.language_id import fit_languages, identify_languages
from tallywell.llm.licenses import scan_licenses
from tallywell.llm.line_dedup import remove_repeated_lines
from tallywell.llm.minhash import MinHash, group_near_duplicates
from tallywell.llm.mixing import mix_sources, word_count
from tallywell.llm.quality import fit_quality, score_quality
from tallywell.llm.substring_dedup import remove_repeated_passages
from tallywell.llm.words import WHITE_SPACE

GOOD_QUALITY = 0.7


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with stupid backoff, using leave-one-out trigram counts."""
    return score_by_backoff(_read_texts(spark, data_dir)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    deduped = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_exact", "n_near", "removed_lines", "text"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors into connected components at a cosine threshold of 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    grouped = group_similar_vectors(vectors, threshold=0.98, within=["label"])
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _held_out(), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a word-bigram similarity threshold of 0.8."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), MinHash(shingle_words=2)
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _held_out(), "score", predicted, "n_passages", "key_passage"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    `score` is 1 if a license is named, otherwise the highest template containment, or 0 if no
    template matches.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    mention_score = (F.size("places") > 0).cast("double")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.greatest(mention_score, F.array_max("matches.containment")).alias("score"),
        F.size("matches").cast("long").alias("n_matches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus mix of at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs.select("doc_id", "source", word_count().alias("size")), rotating_weights
    )
    return mix.usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir), window=35)
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITE_SPACE}]+", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, with up to two substitutions."""
    docs = _read_texts(spark, data_dir)
    overlaps = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return overlaps.drop("text").withColumn("item_ids", item_ids)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _held_out() -> Column:
    return F.coalesce(held_out(), F.lit(False)).alias("held_out")
