"""Mix sources to target weights by upsampling or downsampling whole documents.

A source's sampling rate is its target size divided by its actual size. Each document gets ``floor(rate)``
copies, plus one more with probability equal to the fractional part. Independent Bernoulli sampling would
deviate randomly from the target, so this module uses pivotal sampling (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). It pairs two undecided
documents and randomly transfers probability between them until one is decided, which preserves each
document's inclusion probability and the pair's expected size. The undecided document is carried forward
through a tree reduction over small groups until one document per source remains.

The implementation uses only native Spark expressions. Group size is bounded by the tree's fan-in
regardless of source size, and the sources are never collected onto a single node.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.llm.frames import (
    WORD_PATTERN,
    with_surrogate_key,
    let,
    uniform_hash,
    sanitize_text,
)
from premium_ledger.operators.keyed import BROADCAST_BYTES, lookup, union_all
from premium_ledger.operators.ordered import assign_ids, with_running_aggregates
from premium_ledger.session import pin

FAN_IN = 512
SOURCE_ROW_BYTES = 64
MAX_BROADCAST_MASKS = 1_000_000

WeightFunction = Callable[[Column, Column], Column]


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    return lambda source, rank: F.lit([float(weight) for weight in weights])[
        rank % len(weights)
    ]


def named_weights(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda source, rank: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(float(default))
    )


def compute_source_targets(
    sizes: DataFrame, weight_fn: WeightFunction, share: float, max_copies: int
) -> DataFrame:
    """Aggregate ``source`` and ``size`` rows into ``source``, ``source_size``, ``n_docs`` and ``target``.

    Targets are allocated by water-filling. Sources with the lowest cap-to-weight ratio reach their cap
    first. Capping them in that order raises the level (size per unit of weight) until a source fits within
    its cap, so the final level is the maximum over all steps.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = assign_ids(
        totals, [F.asc_nulls_last("source")], "rank", after=-1
    ).withColumns(
        {
            "weight": weight_fn(F.col("source"), F.col("rank")),
            "cap": F.col("source_size") * float(max_copies),
        }
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_aggregates(
        sources.filter(F.col("weight") > 0),
        [F.col("cap") / F.col("weight"), "rank"],
        sums={"capped_size": F.col("cap"), "capped_weight": F.col("weight")},
    )
    total_weight = running_totals.agg(F.sum("weight")).first()[0] or 0.0
    candidate_levels = F.try_divide(
        budget - F.col("capped_size"), total_weight - F.col("capped_weight")
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least("cap", F.greatest("weight", F.lit(0.0)) * level)
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer expected size between the current pivot (``holder``) and ``challenger`` until one is decided."""
    pivot = state["holder"]
    gain = F.least(pivot["size"] - pivot["mass"], challenger["mass"])
    loss = F.least(challenger["size"] - challenger["mass"], pivot["mass"])
    pivot_gains = challenger["luck"] * (gain + loss) < loss
    total_mass = pivot["mass"] + challenger["mass"]

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        receiver_selected = F.struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("holder"),
            F.array_append(state["winners"], receiver["key"]).alias("winners"),
        )
        donor_rejected = F.struct(
            receiver.withField("mass", total_mass).alias("holder"),
            state["winners"].alias("winners"),
        )
        return F.when(total_mass >= receiver["size"], receiver_selected).otherwise(
            donor_rejected
        )

    receiver_first = F.when(pivot_gains, F.array(pivot, challenger)).otherwise(
        F.array(challenger, pivot)
    )
    return let(receiver_first, transfer_mass)


def _reduce_level(
    candidates: DataFrame, level: int, fan_in: int, seed: int
) -> DataFrame:
    """Reduce each group of adjacent candidates to its selected keys (``winners``) and pivot (``holder``)."""
    random_draw = uniform_hash(F.lit(seed), F.lit(level), "source", "place")
    candidate = F.struct("place", "key", "size", "mass", random_draw.alias("luck"))
    groups = (
        candidates.select(
            "source",
            candidate.alias("player"),
            F.expr(f"place div {fan_in}").alias("place"),
        )
        .groupBy("source", "place")
        .agg(F.sort_array(F.collect_list("player")).alias("players"))
    )
    initial_state = F.struct(
        F.col("players")[0].alias("holder"),
        F.array().cast("array<long>").alias("winners"),
    )
    final_state = F.aggregate(
        F.slice("players", 2, fan_in), initial_state, _pivotal_step
    )
    return groups.select("source", "place", F.inline(F.array(final_state)))


def pivotal_sample(
    candidates: DataFrame, max_per_source: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each candidate selected by pivotal sampling.

    Candidates also have a ``source``, a ``size``, an inclusion probability (``chance``) and a sort key
    (``lot``). The probability of each source's last undecided candidate is rounded to the nearer of 0 and 1,
    so the source deviates from its expected size by at most half of that candidate's size.
    """
    undecided = with_running_aggregates(candidates, ["lot", "key"], ["source"]).select(
        "source",
        (F.col("position") - 1).alias("place"),
        "key",
        "size",
        (F.col("chance") * F.col("size")).alias("mass"),
    )
    selected_by_level = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_per_source:
        groups = pin(_reduce_level(undecided, len(selected_by_level), fan_in, seed))
        selected_by_level.append(groups.select(F.explode("winners").alias("key")))
        undecided = groups.select(
            "source", "place", "holder.key", "holder.size", "holder.mass"
        )
    return union_all(
        [
            *selected_by_level,
            undecided.filter(2 * F.col("mass") >= F.col("size")).select("key"),
        ]
    )


def _with_extra_copy_flag(rows: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Add an ``extra`` column that is 1 for rows in ``selected_keys`` and 0 otherwise.

    Keys are consecutive within a partition, so one bitmask stores the flags for 64 rows. As long as there
    are few enough bitmasks to broadcast, the join avoids shuffling the document text.
    """
    bucket = F.shiftright("key", 6).alias("stretch")
    masks = pin(
        selected_keys.groupBy(bucket).agg(
            F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("mask")
        )
    )
    masks = (
        F.broadcast(masks)
        if masks.count() <= MAX_BROADCAST_MASKS
        else masks.hint("shuffle_hash")
    )
    extra = F.getbit(F.zeroifnull("mask"), F.col("key").bitwiseAND(63).cast("int"))
    return (
        rows.select("*", bucket)
        .join(masks, "stretch", "left")
        .withColumn("extra", extra)
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the sampling plan for each input row, with the ``keep`` columns nested in a ``row`` struct.

    ``size`` is the word count of ``text``. A budget of ``share`` times the corpus size is allocated to the
    sources by weight. Each source's ``target`` is capped at ``max_copies`` times its ``source_size``, and
    the excess is redistributed among the others. ``copies`` is the number of times the document is sampled.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled, and long
    texts are never truncated. Duplicate rows and rows with null ids count as separate documents. The sample
    depends on ids, texts, sources and ``seed``, but not on partitioning. Empty input yields empty output.
    """
    rows = with_surrogate_key(
        docs,
        keep,
        source=F.col("source").cast("string"),
        size=F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long"),
        lot=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    targets = compute_source_targets(rows, weight_fn, share, max_copies)
    max_per_source, source_bytes = targets.agg(
        F.max("n_docs"),
        F.sum(F.zeroifnull(F.octet_length("source")) + SOURCE_ROW_BYTES),
    ).first()
    # Wrap the join key in a struct to make the join null-safe.
    targets = targets.select(
        F.struct("source").alias("origin"), "source_size", "target"
    )
    if (source_bytes or 0) <= BROADCAST_BYTES:
        targets = F.broadcast(targets)
    rows_with_targets = lookup(
        rows.withColumn("origin", F.struct("source")), targets, "origin"
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    candidates = rows_with_targets.select(
        "source", "key", "lot", "size", (rate % 1).alias("chance")
    )
    selected_keys = pivotal_sample(
        candidates.filter(F.col("chance") > 0), max_per_source or 0, fan_in, seed
    )
    return _with_extra_copy_flag(rows_with_targets, selected_keys).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.floor(rate) + F.col("extra")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
):
    """Return each row as many times as ``plan_mix`` samples it, with all columns unchanged."""
    plan = plan_mix(docs, weight_fn, share, max_copies, seed, keep=["*"])
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
