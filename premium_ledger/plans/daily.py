"""End-to-end daily pipeline: import the uploads, post the queue and summarise the run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import time_literal
from premium_ledger.operators.assessment import get_pending_requests
from premium_ledger.plans.intake import import_uploads
from premium_ledger.plans.posting import plan_posting
from premium_ledger.reports.runs import run_summary
from premium_ledger.sources.batch import Batch, Store, append, written_rows_by_table
from premium_ledger.sources.tables import Tables


def upload_to_ledger(
    store: Store, files: DataFrame, as_of: datetime, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Run the daily pipeline for ``as_of`` and return its summary.

    Import and posting commit under separate run IDs, so a retry resumes at the unfinished step.
    Late-arriving files are skipped with a warning until a run with a different ``as_of``.
    """

    def post_and_summarise(tables: Tables) -> Batch:
        posting = plan_posting(
            get_pending_requests(tables["staging"], tables), tables, as_of, config
        )
        summary = run_summary(written_rows_by_table(store.spark, posting.writes))
        timestamped_summary = summary.withColumn("processed_at", time_literal(as_of))
        return posting.plus(append("run_summaries", timestamped_summary))

    run_id_prefix = f"day-{as_of.isoformat()}"
    import_uploads(store, files, as_of, config, run_id=f"{run_id_prefix}-import")
    store.run(post_and_summarise, run_id=f"{run_id_prefix}-post")
    return store.tables()["run_summaries"].filter(
        F.col("processed_at") == time_literal(as_of)
    )
