"""Update each country's treatment gap as responses are submitted, amended and withdrawn.

Any response can change at any time, so a narrow state table tracks each one's contribution.
A superseding message retracts the old contribution and adds its own, and only these deltas are
applied to the totals. The table is scanned for the batch's IDs without a full shuffle or rewrite.

State levels are compacted like carries in a binary counter. After n batches there are about log n
levels, and no row has been written more than log n times.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywell.functions.answers import is_at_risk, is_untreated, is_withdrawal
from tallywell.functions.measures import gap_rate, totals
from tallywell.operators.grouping import latest_per_key
from tallywell.operators.joins import broadcast_if_small
from tallywell.operators.relational import filter_not_null
from tallywell.schema import MESSAGE_ORDER
from tallywell.scratch import stored_briefly
from tallywell.sources.lake import replace_parquet
from tallywell.streaming.watch import start_query

_COUNT_COLUMNS = ("responses", "at_risk", "untreated")


def start_treatment_gap(
    feed: DataFrame, result_dir: str, state_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each country's `responses`, `at_risk`, `untreated` and `gap_rate` in `result_dir`.

    `state_dir` holds the latest messages, the running totals and the checkpoint. A batch never
    overwrites its input state folders, so a retried batch sees the same state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_state(template_df: DataFrame, name: str) -> DataFrame:
            return batch_df.sparkSession.read.schema(template_df.schema).parquet(
                f"{state_dir}/{name}"
            )

        def write_state(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{state_dir}/{name}")

        active_levels = [
            level for level in range(batch_id.bit_length()) if batch_id >> level & 1
        ]
        target_level = min(set(range(len(active_levels) + 1)) - set(active_levels))
        with stored_briefly(_get_latest_messages(batch_df)) as incoming_df:
            state_dfs = [
                read_state(incoming_df, f"standing/{level}") for level in active_levels
            ]
            merged_df = (
                _get_latest_messages(incoming_df, *state_dfs[:target_level])
                if target_level
                else incoming_df
            )
            write_state(merged_df, f"standing/{target_level}")

            previous_df = _challenged(state_dfs, incoming_df)
            counts_df = _get_count_deltas(
                _get_latest_messages(incoming_df, previous_df), 1
            ).union(_get_count_deltas(previous_df, -1))
            if batch_id > 0:
                counts_df = counts_df.union(
                    read_state(counts_df, f"totals/{(batch_id - 1) % 2}")
                )
            totals_df = counts_df.groupBy("country").agg(*totals(*_COUNT_COLUMNS))
            write_state(totals_df.filter("responses > 0"), f"totals/{batch_id % 2}")
        replace_parquet(
            read_state(totals_df, f"totals/{batch_id % 2}").select("*", gap_rate()),
            result_dir,
        )

    return start_query(
        _add_count_flags(feed), process_batch, f"{state_dir}/checkpoint", every
    )


def _add_count_flags(feed: DataFrame) -> DataFrame:
    """Select messages with a non-null `response_id` and flag the counts each contributes to."""
    is_active = ~is_withdrawal()
    return filter_not_null(feed, "response_id").select(
        "response_id",
        *MESSAGE_ORDER,
        "country",
        is_active.alias("responses"),
        (is_active & is_at_risk()).alias("at_risk"),
        (is_active & is_untreated()).alias("untreated"),
    )


def _get_latest_messages(*messages: DataFrame) -> DataFrame:
    return latest_per_key(
        reduce(DataFrame.unionByName, messages), ["response_id"], MESSAGE_ORDER
    )


def _challenged(state_dfs: list[DataFrame], incoming_df: DataFrame) -> DataFrame:
    """Return the latest stored message per incoming response, pruning row groups by ID range."""
    if not state_dfs:
        return incoming_df.limit(0)
    min_id, max_id = incoming_df.agg(F.min("response_id"), F.max("response_id")).first()
    ids_df = broadcast_if_small(incoming_df.select("response_id"))
    pruned_dfs = (
        df.filter(F.col("response_id").between(min_id, max_id)) for df in state_dfs
    )
    return _get_latest_messages(
        *(df.join(ids_df, "response_id", "left_semi") for df in pruned_dfs)
    )


def _get_count_deltas(messages: DataFrame, sign: int) -> DataFrame:
    return messages.select(
        "country", *((F.col(n).cast("bigint") * sign).alias(n) for n in _COUNT_COLUMNS)
    )
