"""Detect journals that are anomalous for their agent, to prioritize them for audit.

A journal's peer group is all journals with the same agent and type. Each feature gets a surprisal score
in nats: the negative log of the value's frequency in the peer group or, for the amount, half the squared
z-score. Statistics for agents with few journals are smoothed toward those of the journal type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import truncate_to_day
from premium_ledger.operators.keyed import lookup
from premium_ledger.operators.ordered import assign_ids
from premium_ledger.operators.receivables import select_journal_columns
from premium_ledger.reports.accounts import active_lines
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables

CATEGORICAL_FEATURES = ("accounts", "weekday", "hour", "delay")
# Number of journals at which an agent's history gets the same weight as the journal type's prior.
PRIOR_JOURNALS = 20
# Variance floor (about 10% of the amount), so small deviations from a constant amount are not flagged.
MIN_LOG_VARIANCE = 0.01
DECIMAL_PLACES = 6


def _build_journal_features(tables: Tables) -> DataFrame:
    """Return one row per journal with its peer group, signed log amount and categorical features."""
    postings = F.sort_array(F.collect_set(F.concat_ws(":", "account_code", "dr_cr")))
    lines = (
        active_lines(tables["gl_lines"])
        .groupBy("trn_id")
        .agg(
            F.min("agent_id").alias("agent_id"),
            F.array_join(postings, " ").alias("accounts"),
        )
    )
    amount = F.col("total_amount").cast("double")
    delay = F.datediff(truncate_to_day("created_at"), truncate_to_day("journal_date"))
    features = dict(
        accounts=F.col("accounts"),
        weekday=F.dayofweek("created_at"),
        hour=F.hour("created_at"),
        delay=F.signum(delay) * F.ceil(F.log2(F.abs(delay) + 1)),
    )
    headers = select_journal_columns(
        tables["gl_transactions"],
        "trt_code",
        "total_amount",
        "journal_date",
        "created_at",
    )
    return headers.join(lines, "trn_id", "left").select(
        "trn_id",
        "agent_id",
        "trt_code",
        "total_amount",
        F.struct("trt_code").alias("kind"),
        F.struct("agent_id", "trt_code").alias("peers"),
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("size"),
        *(
            F.concat_ws("=", F.lit(name), features[name]).alias(name)
            for name in CATEGORICAL_FEATURES
        ),
    )


def _smoothed_mean(
    group_sum: Column, group_count: Column, prior_mean: Column
) -> Column:
    return (F.zeroifnull(group_sum) + PRIOR_JOURNALS * prior_mean) / (
        group_count + PRIOR_JOURNALS
    )


def _compute_peer_amount_stats(journals: DataFrame) -> DataFrame:
    type_stats = journals.groupBy("kind").agg(
        *alias_columns(kind_mean=F.avg("size"), kind_variance=F.var_pop("size"))
    )
    peer_stats = journals.groupBy("kind", "peers").agg(
        *alias_columns(
            seen=F.count("size"), added=F.sum("size"), spread=F.var_pop("size")
        )
    )
    sample_size = F.col("seen")
    variance = _smoothed_mean(
        F.col("spread") * sample_size, sample_size, F.col("kind_variance")
    )
    return lookup(peer_stats, type_stats, "kind").select(
        "peers",
        _smoothed_mean(F.col("added"), sample_size, F.col("kind_mean")).alias("mean"),
        F.greatest(variance, F.lit(MIN_LOG_VARIANCE)).alias("variance"),
    )


def _compute_peer_category_shares(journals: DataFrame) -> DataFrame:
    """Return the smoothed frequency (``share``) of each categorical value observed in each peer group."""
    category_counts = pin(
        journals.select(
            "kind", "peers", F.explode(F.array(*CATEGORICAL_FEATURES)).alias("habit")
        )
        .groupBy("kind", "peers", "habit")
        .count()
    )
    journal_count = F.sum("count") / len(CATEGORICAL_FEATURES)
    type_category_counts = category_counts.groupBy("kind", "habit").agg(
        F.sum("count").alias("kind_count")
    )
    type_sizes = category_counts.groupBy("kind").agg(journal_count.alias("kind_size"))
    peer_group_sizes = category_counts.groupBy("peers").agg(
        journal_count.alias("peer_count")
    )
    share = _smoothed_mean(
        F.col("count"), F.col("peer_count"), F.col("kind_count") / F.col("kind_size")
    )
    return (
        lookup(
            category_counts,
            type_category_counts.join(type_sizes, "kind"),
            ["kind", "habit"],
        )
        .transform(lookup, peer_group_sizes, "peers")
        .select("peers", "habit", share.alias("share"))
    )


def score_unusual_journals(tables: Tables) -> DataFrame:
    """Return each journal's anomaly ``score``, ``rank`` (highest score first) and main ``reason``."""
    journals = pin(_build_journal_features(tables))
    category_shares = pin(_compute_peer_category_shares(journals))
    enriched = lookup(journals, _compute_peer_amount_stats(journals), "peers")
    for name in CATEGORICAL_FEATURES:
        enriched = lookup(
            enriched,
            category_shares.toDF("peers", name, f"{name}_share"),
            ["peers", name],
        )
    feature_scores = {name: -F.log(f"{name}_share") for name in CATEGORICAL_FEATURES}
    feature_scores["amount"] = F.zeroifnull(
        (F.col("size") - F.col("mean")) ** 2 / F.col("variance") / 2
    )
    top_feature = F.greatest(
        *(
            F.struct(*literal_columns(surprise=score, reason=name))
            for name, score in feature_scores.items()
        )
    )
    scored = enriched.select(
        "trn_id",
        "agent_id",
        "trt_code",
        "total_amount",
        F.round(sum(feature_scores.values()), DECIMAL_PLACES).alias("score"),
        top_feature["reason"].alias("reason"),
    )
    return assign_ids(scored, [F.desc("score"), "trn_id"], "rank")
