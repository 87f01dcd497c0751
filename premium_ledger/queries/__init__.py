"""Entry points for all jobs and reports, each taking a SparkSession and a directory of business tables.

``data_dir`` is read-only. Except for streaming queries, it may also be the state directory of earlier jobs.
A job commits its changes to ``state_dir`` and returns the result read back from there; rerunning it with
the same directory resumes from the committed state. If ``state_dir`` is omitted, the job starts from
scratch in a new directory under the cluster's shared directory.
"""

from datetime import datetime

# Scheduled time of the next posting run. Time-dependent queries accept ``as_of`` to override it.
NEXT_RUN = datetime(2024, 2, 1, 10)
