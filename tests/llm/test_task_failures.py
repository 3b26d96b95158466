"""Check that retrying a partially completed task does not change corpus counts."""

from tallywell.llm.substring_dedup import remove_repeated_passages
from tests.llm.plain import assert_same_rows
from tests.test_task_failures import fail_first_attempt


def test_task_retry_does_not_create_false_duplicates(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").select(
        "doc_id", "text"
    )
    retried_df = remove_repeated_passages(fail_first_attempt(docs_df), block_bytes=5000)
    assert_same_rows(retried_df, remove_repeated_passages(docs_df).collect())
