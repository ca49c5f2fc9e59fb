"""A positive-versus-rest LSTM over each post's full word sequence, with data-parallel training.

Examples are sharded and sorted by hash, so the model does not depend on the cluster or on the input partitioning.
Several times per epoch, each task resumes from the broadcast weights and optimizer state and trains on mini-batches
from its own shard, and the results are averaged (local SGD; Stich, 2019). Feature hashing keeps the weights at a
fixed size of about 5 MB regardless of the data.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from moodtide.functions.hashing import hash_words_to_buckets
from moodtide.ml.embeddings import EMBEDDING_DIM
from moodtide.ml.features import N_BUCKETS
from moodtide.ml.lstm import Adam, LstmNetwork
from moodtide.ml.partial_sums import as_list_array, sum_over_partitions
from moodtide.ml.persistence import get_model_folder, replacing_model
from moodtide.ml.splits import SEED, TRAIN, filter_split
from moodtide.scaling.workspace import truncate_lineage

DEFAULT_NETWORK = LstmNetwork(n_tokens=N_BUCKETS, width=EMBEDDING_DIM, units=100)

_MIN_SHARDS = 8
# Cap the shard size so that retrying a failed task is cheap.
_MAX_SHARD_ROWS = 1_000_000
_SYNCS_PER_EPOCH = 3
# Averaging n shards multiplies the effective batch size by n, so Adam's learning rate scales by sqrt(n), up to a cap.
_MAX_LEARNING_RATE_SCALE = 8
_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class RecurrentModel:
    """An LSTM architecture and its trained weights."""

    network: LstmNetwork
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        epochs: int = 5,
        batch_size: int = 64,
        learning_rate: float = 0.001,
        network: LstmNetwork = DEFAULT_NETWORK,
        n_shards: int | None = None,
    ) -> "RecurrentModel":
        """Train on rows with ``words`` and a 0/1 ``label``.

        Other columns, such as an ID, are included in the sharding hash to distinguish duplicate texts.
        """
        sc = examples.sparkSession.sparkContext
        n_rows = examples.count()
        n_shards = n_shards or max(_MIN_SHARDS, math.ceil(n_rows / _MAX_SHARD_ROWS))
        scaled_lr = learning_rate * min(math.sqrt(n_shards), _MAX_LEARNING_RATE_SCALE)
        hashed_df = examples.select(
            "words", "label", xxhash64(*examples.columns).alias("draw")
        )
        shuffled_df = hashed_df.repartition(n_shards, "draw").sortWithinPartitions(
            "draw"
        )
        shards_df = truncate_lineage(
            shuffled_df.withColumn(
                "tokens", hash_words_to_buckets(col("words"), network.n_tokens)
            ).drop("words")
        )

        state = np.pad(network.initial_weights(SEED)[None], ((0, 2), (0, 0)))
        steps_per_round = math.ceil(n_rows / (n_shards * _SYNCS_PER_EPOCH * batch_size))
        for sync_round in range(epochs * _SYNCS_PER_EPOCH):
            epoch, subset_id = divmod(sync_round, _SYNCS_PER_EPOCH)
            round_df = shards_df.filter(
                pmod(xxhash64("draw", lit(epoch)), lit(_SYNCS_PER_EPOCH)) == subset_id
            )
            state_bc = sc.broadcast(state)
            train_fn = partial(
                _train_shard,
                network,
                state_bc,
                sync_round * steps_per_round,
                batch_size,
                scaled_lr,
            )
            state = (
                state + sum_over_partitions(round_df, train_fn, state.shape) / n_shards
            ).astype(np.float32)
            state_bc.destroy()
        return cls(network, state[0])

    @classmethod
    def fit_and_score(cls, examples: DataFrame) -> tuple["RecurrentModel", DataFrame]:
        """Fit on the training split, then add ``probability`` to all rows."""
        model = cls.fit(filter_split(examples, TRAIN))
        return model, model.with_probability(examples)

    def with_probability(self, tokenized_df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` for each row's ``words``."""
        network = self.network
        weights_bc = tokenized_df.sparkSession.sparkContext.broadcast(
            self.weights.astype(np.float64)
        )

        @arrow_udf("double")
        def predict_proba(tokens: pa.Array) -> pa.Array:
            sequences = tokens.to_numpy(zero_copy_only=False)
            batches = np.array_split(
                sequences, math.ceil(len(sequences) / _SCORING_BATCH_SIZE)
            )
            return pa.array(
                np.concatenate(
                    [network.predict(weights_bc.value, batch) for batch in batches]
                )
            )

        return tokenized_df.withColumn(
            "probability",
            predict_proba(hash_words_to_buckets(col("words"), network.n_tokens)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the layer sizes and weights, including embeddings, replacing any existing model at ``path``."""
        layer_sizes = {name: [size] for name, size in asdict(self.network).items()}
        table = pa.table({**layer_sizes, "weights": as_list_array(self.weights[None])})
        with replacing_model(spark, path) as folder:
            spark.createDataFrame(table).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RecurrentModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(get_model_folder(spark, path)).toArrow()
        return cls(
            LstmNetwork(**table.drop_columns("weights").to_pylist()[0]),
            table["weights"][0].values.to_numpy(),
        )


def _train_shard(
    network: LstmNetwork,
    shared: Broadcast,
    steps_taken: int,
    batch_size: int,
    learning_rate: float,
    chunks: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on the given rows of one shard and return the delta of the weights and optimizer state."""
    state = shared.value.copy()
    optimizer = Adam(network, state, learning_rate, steps_taken)
    rng = np.random.default_rng([SEED, steps_taken])
    for chunk in chunks:
        sequences = chunk["tokens"].to_numpy(zero_copy_only=False)
        labels = chunk["label"].to_numpy()
        shuffled_indices = rng.permutation(len(labels))
        for start in range(0, len(shuffled_indices), batch_size):
            batch_indices = shuffled_indices[start : start + batch_size]
            optimizer.update(
                *network.gradient(
                    state[0], sequences[batch_indices], labels[batch_indices]
                )
            )
    return state - shared.value
