"""Predict which policies will be paid too late to qualify for the early commission."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.functions.dates import truncate_to_day, start_of_day
from premium_ledger.operators.context import deduplicate_policies_by_number
from premium_ledger.reports.activity import first_collection_times
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables

LATE_AFTER_DAYS = 30
CATEGORICAL_COLUMNS = ["payment_method", "currency", "branch_id", "agent_id"]
NUM_HASHED_FEATURES = 1 << 16
# Precision of the Gaussian prior on each weight. Shrinks agents with few policies toward the average.
PRIOR_STRENGTH = 4.0
TYPICAL_LOG_PREMIUM = 8.0


def label_policies(tables: Tables, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Return each policy's features and ``is_late`` label, which is null until it has a collection."""
    policies = deduplicate_policies_by_number(
        tables["policies"], "effective_date", "net_premium", *CATEGORICAL_COLUMNS
    )
    log_premium = F.log1p(F.abs("net_premium")) - TYPICAL_LOG_PREMIUM
    days_to_collection = F.datediff(
        truncate_to_day("collected_at"), truncate_to_day("effective_date")
    )
    return policies.join(
        first_collection_times(tables["collections"]), "policy_number", "left"
    ).select(
        "policy_id",
        "effective_date",
        (days_to_collection > late_after_days).alias("is_late"),
        F.zeroifnull(F.round(log_premium * 2) / 2).alias("size"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in CATEGORICAL_COLUMNS
        ),
    )


def predict_late_collection(
    tables: Tables, split_date: date, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Train on policies effective before ``split_date`` and predict ``late_probability`` for the rest.

    The model is an L2-regularized logistic regression. Policies with identical features and label are
    first aggregated into one weighted row, so training iterates over far fewer rows than the table has.
    """
    policies = pin(label_policies(tables, late_after_days))
    scoring_df = policies.filter(F.col("effective_date") >= start_of_day(split_date))
    train_df = policies.filter(
        (F.col("effective_date") < start_of_day(split_date))
        & F.col("is_late").isNotNull()
    )
    num_examples, num_late = train_df.agg(F.count("*"), F.count_if("is_late")).first()

    if num_late in (0, num_examples):
        probability = F.lit((num_late + 1) / (num_examples + 2))
    else:
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL_COLUMNS, "size"],
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        grouped_examples = train_df.groupBy(
            *CATEGORICAL_COLUMNS, "size", F.col("is_late").cast("double").alias("label")
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / num_examples,
            standardization=False,
            tol=1e-5,
        ).fit(hasher.transform(grouped_examples.count()))
        scoring_df = model.transform(hasher.transform(scoring_df))
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "policy_id", "is_late", probability.alias("late_probability")
    )
