"""Results must not change when tasks are recomputed after executor loss."""

from contextlib import contextmanager

import pytest

from premium_ledger.llm import queries
from tests.llm.corpus import sorted_rows


def simulate_executor_loss(spark) -> None:
    """Remove the executor's shuffle outputs and cached blocks, as if it had been lost."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd_id in java_context.getPersistentRDDs():
        java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss after every checkpoint. Yields a running list of checkpointed DataFrames."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_then_lose_executor(df):
        checkpoints.append(original_checkpoint(df))
        simulate_executor_loss(spark)
        return checkpoints[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", checkpoint_then_lose_executor)
        yield checkpoints


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.token_files,
        queries.source_mix,
        queries.embedding_neighbours,
        queries.near_duplicate_classes,
        queries.url_verdicts,
    ],
)
def test_recomputed_result_is_unchanged_after_executor_loss(
    scattered, small_dir, query
):
    with losing_executors(scattered) as checkpoints:
        result_df = query(scattered, small_dir)
    initial_rows = sorted_rows(result_df)
    simulate_executor_loss(scattered)
    assert checkpoints and initial_rows and sorted_rows(result_df) == initial_rows
