"""A fastText-style classifier on averaged subword embeddings (Joulin et al., "Bag of tricks for efficient
text classification", 2017).

Words, word bigrams and character n-grams are hashed into a single embedding table. Each text is represented
by the mean of its embeddings, which a softmax layer maps to class probabilities. Training runs stochastic
gradient descent (SGD) on shards of the examples in parallel and averages the models after every epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.llm.arrays import blocks, lengths_to_run_ids, splitmix64, hash_words
from premium_ledger.llm.frames import (
    select_id_and_text,
    cache_per_worker,
    checkpoint_and_free_shuffles,
    sanitize_text,
)
from premium_ledger.session import pin

BUCKET_BITS = 18
DIMENSIONS = 8
CHAR_NGRAM_SIZES = (3, 4)
NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Embedding rows for the end-of-text marker (present even in empty texts) and for consecutive repeated words.
END_OF_TEXT, WORD_REPEATED = 0, 1
MODEL_PARTS = 64
PART_COLUMNS = "part long, values binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the number of labelled texts; texts are not truncated.

    Each shard takes at least ``steps`` gradient steps per epoch, so small shards repeat their examples.
    """

    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    passes: int = 3
    steps: int = 6_000
    learning_rate: float = 2.0
    n_classes: int = 2
    seed: int = 0


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index and embedding row of every occurrence."""
    yield np.arange(len(texts)), np.full(len(texts), END_OF_TEXT)

    word_hashes, text_ids = hash_words(texts)
    yield text_ids, _hashes_to_buckets(word_hashes)
    bigram_buckets = np.where(
        word_hashes[:-1] == word_hashes[1:],
        WORD_REPEATED,
        _hashes_to_buckets(splitmix64(word_hashes[:-1]) + word_hashes[1:]),
    )
    is_same_text = text_ids[:-1] == text_ids[1:]
    yield text_ids[1:][is_same_text], bigram_buckets[is_same_text]

    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    text_ids = lengths_to_run_ids([len(text) for text in padded_texts])
    ngram_hashes = splitmix64(code_points)
    for ngram_size in range(2, max(CHAR_NGRAM_SIZES) + 1):
        ngram_hashes = (
            ngram_hashes[:-1] + code_points[ngram_size - 1 :]
        ) * NGRAM_HASH_MULTIPLIER
        if ngram_size in CHAR_NGRAM_SIZES:
            is_same_text = text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :]
            yield text_ids[ngram_size - 1 :][is_same_text], _hashes_to_buckets(
                ngram_hashes[is_same_text]
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding rows of a single text and their relative frequencies."""
    rows, counts = np.unique(
        np.concatenate([rows for _, rows in features(text)]), return_counts=True
    )
    return rows.astype(np.int32), (counts / counts.sum()).astype(np.float32)


class Classifier:
    """An embedding table and an output layer, stored as views of a single ``parameters`` matrix."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = np.array(parameters, np.float32).reshape(-1, DIMENSIONS)
        self.embeddings, self.output = np.split(self.parameters, [1 << BUCKET_BITS])

    @classmethod
    def untrained(cls, n_classes: int, seed: int) -> "Classifier":
        """Create a model with zero-initialised embeddings, so features unseen in training add no signal."""
        output_weights = np.random.default_rng(seed).normal(
            size=(n_classes, DIMENSIONS)
        )
        return cls(
            np.vstack([np.zeros((1 << BUCKET_BITS, DIMENSIONS)), output_weights])
        )

    def step(
        self, rows: np.ndarray, weights: np.ndarray, label: int, rate: float
    ) -> None:
        """Apply one SGD update for the cross-entropy loss of a single example."""
        vectors = self.embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = _softmax(self.output @ hidden)
        error[label] -= 1
        self.embeddings[rows] = vectors - np.outer(weights, rate * error @ self.output)
        self.output -= np.outer(rate * error, hidden)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities per text. The output layer is linear, so it is applied before mean pooling."""
        bucket_logits = self.output @ self.embeddings.T
        logits = np.zeros((len(self.output), len(texts)))
        counts = np.zeros(len(texts))
        for block in blocks(texts):
            n_texts = block.stop - block.start
            for text_ids, rows in features(texts[block]):
                counts[block] += np.bincount(text_ids, minlength=n_texts)
                logits[:, block] += [
                    np.bincount(text_ids, class_logits.take(rows), n_texts)
                    for class_logits in bucket_logits
                ]
        return _softmax(logits / counts).T

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"parameters": [self.parameters.tobytes()]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        return cls(
            np.frombuffer(spark.read.parquet(path).first().parameters, np.float32)
        )


def _deduplicate_labelled_texts(labelled_df: DataFrame) -> DataFrame:
    """Keep the max ``text`` per id and label, and materialise it. Only texts with duplicate keys are shuffled."""
    labelled_df = pin(labelled_df)
    keys = ["doc_id", "label"]
    duplicate_keys_df = pin(
        labelled_df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    if duplicate_keys_df.isEmpty():
        return labelled_df
    unique_df = labelled_df.join(F.broadcast(duplicate_keys_df), keys, "left_anti")
    duplicates_df = labelled_df.join(F.broadcast(duplicate_keys_df), keys, "left_semi")
    return pin(
        unique_df.unionByName(
            duplicates_df.groupBy(*keys).agg(F.max("text").alias("text"))
        )
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` labels and materialise their ``text``. The limit bounds the broadcast size."""
    sampled_labels_df = (
        labels.selectExpr(
            "CAST(doc_id AS long) AS doc_id", "TRY_CAST(label AS int) AS label"
        )
        .filter(
            F.col("doc_id").isNotNull()
            & F.col("label").between(0, config.n_classes - 1)
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id", "label")
        .limit(config.max_examples)
    )
    return _deduplicate_labelled_texts(
        select_id_and_text(docs).join(F.broadcast(sampled_labels_df), "doc_id")
    )


def _train_epoch(
    examples_df: DataFrame,
    n_shards: int,
    start: Classifier,
    config: TrainingConfig,
    epoch: int,
) -> Classifier:
    """Train a copy of ``start`` per shard. Executors average the copies, so the driver collects only one model."""
    broadcast_params = examples_df.sparkSession.sparkContext.broadcast(start.parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_pylist()
        feature_bags = [
            _bag_of_features(texts[row : row + 1]) for row in range(len(texts))
        ]
        rng = np.random.default_rng([config.seed, epoch, shard["shard"][0].as_py()])
        order = rng.permutation(max(config.steps, len(feature_bags))) % len(
            feature_bags
        )
        progress = (
            np.linspace(epoch, epoch + 1, len(order), endpoint=False) / config.passes
        )
        model = Classifier(broadcast_params.value)
        for row, rate in zip(
            order.tolist(), (config.learning_rate * (1 - progress)).tolist()
        ):
            model.step(*feature_bags[row], labels[row], rate)
        parts = [
            part.tobytes() for part in np.array_split(model.parameters, MODEL_PARTS)
        ]
        return pa.table({"part": np.arange(MODEL_PARTS), "values": parts})

    def average_parameters(replicas: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(replica, np.float32)
            for replica in sorted(replicas["values"].to_pylist())
        ]
        return pa.table(
            {
                "part": replicas["part"][:1],
                "values": [np.mean(values, axis=0).tobytes()],
            }
        )

    parts = checkpoint_and_free_shuffles(
        examples_df.withColumn(
            "shard", F.pmod(F.hash("doc_id", F.lit(epoch)), F.lit(n_shards))
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, PART_COLUMNS)
        .groupBy("part")
        .applyInArrow(average_parameters, PART_COLUMNS)
    ).collect()
    broadcast_params.destroy()
    return Classifier(
        np.frombuffer(b"".join(values for _, values in sorted(parts)), np.float32)
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict the zero-based ``label`` from ``text``, joining the inputs on ``doc_id``.

    Null ids and labels that are null, out of range or unmatched are ignored. Duplicate labels count once,
    and conflicting labels are all kept. If an id has several texts, the lexicographically largest is used.
    With no training examples, the model predicts a uniform distribution.
    """
    examples_df = _sample_training_examples(docs, labels, config)
    n_shards = math.ceil(examples_df.count() / config.examples_per_shard)
    model = Classifier.untrained(config.n_classes, config.seed)
    for epoch in range(config.passes if n_shards else 0):
        model = _train_epoch(examples_df, n_shards, model, config, epoch)
    return model


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a per-class ``probabilities`` column computed from the untruncated ``text``. Null is treated as empty.

    All rows are kept, identical texts get identical scores, and an existing column of that name is replaced.
    """
    get_model = cache_per_worker(docs.sparkSession, Classifier, model.parameters)

    @F.arrow_udf("array<double>")
    def class_probabilities(texts: pa.Array) -> pa.Array:
        probs = get_model().probabilities(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
        )

    return docs.withColumn("probabilities", class_probabilities(sanitize_text()))
