"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the previous stage's output and the dataset directory, which contains the
benchmark. All stages except the last preserve the input schema, including any extra columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.llm.dataset import read_corpus_table, rotating_weights
from tallywell.llm.decontamination import find_contamination
from tallywell.llm.language_id import fit_languages, identify_languages
from tallywell.llm.line_dedup import remove_repeated_lines
from tallywell.llm.minhash import drop_near_duplicates
from tallywell.llm.mixing import first_words, mix_sources, word_count
from tallywell.llm.words import WHITE_SPACE
from tallywell.llm.workspace import store, workspace

MIN_LANGUAGE_SCORE = 0.5

# A text's language is unknown if no language model compresses it below its raw size.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    The language model is trained on `docs`. Rows with a null `lang` are classified like any other.
    If every `lang` is null, there is no training data and only texts without letters are dropped.
    """
    model = fit_languages(docs)
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return (
        identify_languages(_nest_metadata_columns(docs), model)
        .filter(is_known)
        .transform(_unnest_metadata_columns, docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines within edit distance 2, keeping the first, and drop emptied documents.

    `n_chars` is recomputed for modified texts. Texts that were already null or empty pass through,
    as do duplicate rows, which the next stage deduplicates.
    """
    deduped_df = remove_repeated_lines(_nest_metadata_columns(docs))
    is_modified = F.size("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("rest.n_chars"))
    deduped_df = deduped_df.withColumn(
        "rest", F.col("rest").withField("n_chars", n_chars)
    )
    has_words = F.col("text").rlike(f"[^{WHITE_SPACE}]")
    return deduped_df.filter(~is_modified | has_words).transform(
        _unnest_metadata_columns, docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest ID (nulls last).

    Documents match at 80% similarity of their five-word shingles. Texts without words never match
    and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _nest_metadata_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).transform(
        _unnest_metadata_columns, docs
    )


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 into one row per sample, with `shard` and `position`.

    Null is treated as a separate source, and texts without words are excluded. The sample that
    reaches a source's target is truncated to `taken` words. Output columns overwrite input columns
    of the same name.
    """
    mixed_df = mix_sources(docs.withColumn("size", word_count()), rotating_weights).rows
    is_truncated = F.col("taken") < F.col("size")
    text = F.when(is_truncated, first_words("text", F.col("taken"))).otherwise(
        F.col("text")
    )
    mixed_df = mixed_df.withColumn("text", text)
    return mixed_df.withColumn(
        "n_chars", F.when(is_truncated, F.length("text")).otherwise(F.col("n_chars"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table, writing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a `rest` struct so stage outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unnest_metadata_columns(rows: DataFrame, like: DataFrame) -> DataFrame:
    columns = (
        "text" if name == "text" else F.col("rest")[name].alias(name)
        for name in like.columns
    )
    return rows.select(*columns)
