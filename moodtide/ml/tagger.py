"""A part-of-speech tagger that sums the weighted log odds of hashed spelling and context features.

Training is a single count of feature-tag co-occurrences. Feature hashing bounds the model size for any vocabulary.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from moodtide.ml.partial_sums import as_list_array

UNKNOWN_TAG = "X"
MAX_TAGS = 64

# Prime, so that every bit of a feature's hash affects its bucket.
_N_FEATURE_BUCKETS = 524_287
# Each feature template is a tuple of (extractor name, offset from the token being tagged) pairs.
_FEATURE_TEMPLATE_WEIGHTS = {
    (("word", 0),): 2.0,
    (("shape", 0),): 1.0,
    (("last_two", 0),): 0.4,
    (("last_three", 0),): 0.4,
    (("word", -1),): 0.8,
    (("word", 1),): 0.6,
    (("word", -1), ("word", 0)): 1.0,
    (("word", 0), ("word", 1)): 1.0,
    (("word", -1), ("word", 1)): 0.6,
    (("word", -2), ("word", -1)): 0.4,
    (("word", 1), ("word", 2)): 0.4,
    (("word", -1), ("last_two", 0)): 0.4,
    (("last_two", 0), ("word", 1)): 0.4,
}
_FEATURE_EXTRACTORS = {
    "word": lambda word: word,
    "shape": lambda word: re.sub(
        r"[^\x00-\x7f]+", "*", re.sub(r"\d+", "0", re.sub(r"[^\W\d]+", "a", word))
    )[:2],
    "last_two": lambda word: word[-2:],
    "last_three": lambda word: word[-3:],
}
# Pseudocount added to each feature, distributed across tags in proportion to their priors.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class Tagger:
    """The tag set, the feature buckets seen in training (``slots``) and each bucket's log odds per tag.

    The last row of ``weights`` holds the log priors.
    """

    tags: list[str]
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sentences: DataFrame) -> "Tagger":
        """Fit on arrays of lowercase ``words`` and their ``tags``. With no tags, the model always predicts ``X``."""
        tag_rows = (
            sentences.select(explode("tags").alias("tag"))
            .filter("tag != ''")
            .distinct()
            .take(MAX_TAGS + 1)
        )
        if len(tag_rows) > MAX_TAGS:
            raise ValueError(f"The sentences use more than {MAX_TAGS} parts of speech")
        tags = sorted(row.tag for row in tag_rows) or [UNKNOWN_TAG]

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tag_ids = (
                    pc.index_in(batch["tags"].flatten(), pa.array(tags))
                    .fill_null(-1)
                    .to_numpy()
                )
                cells = [
                    (buckets * len(tags) + tag_ids)[tag_ids >= 0]
                    for buckets in _hash_features(batch["words"])
                ]
                yield pa.record_batch(
                    list(np.unique(np.concatenate(cells), return_counts=True)),
                    ["cell", "n"],
                )

        totals = (
            sentences.mapInArrow(count_pairs, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        buckets, row_indices = np.unique(
            totals["cell"].to_numpy() // len(tags), return_inverse=True
        )
        counts = np.zeros((len(buckets), len(tags)), np.float32)
        counts[row_indices, totals["cell"].to_numpy() % len(tags)] = totals[
            "n"
        ].to_numpy()
        priors = (counts.sum(axis=0) + 1) / (counts.sum() + len(tags))
        odds = (counts / priors + _SMOOTHING) / (
            counts.sum(axis=1, keepdims=True) + _SMOOTHING
        )
        return cls(
            tags,
            np.append(buckets, _N_FEATURE_BUCKETS),
            np.log(np.vstack([odds, priors])),
        )

    def tag(self, sentences: pa.ListArray) -> list[str]:
        """Predict a tag for each lowercase word and return the tags of all sentences as one flat list."""
        bucket_to_row = np.full(_N_FEATURE_BUCKETS + 1, -1, np.int32)
        bucket_to_row[self.slots] = np.arange(len(self.slots))
        scores = np.tile(self.weights[-1], (len(sentences.flatten()), 1))
        for weight, buckets in zip(
            _FEATURE_TEMPLATE_WEIGHTS.values(), _hash_features(sentences)
        ):
            row_indices = bucket_to_row[buckets]
            scores += (
                self.weights[row_indices]
                * (np.float32(weight) * (row_indices >= 0))[:, None]
            )
        return [self.tags[tag_id] for tag_id in scores.argmax(axis=1).tolist()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new folder."""
        arrays = {
            "slots": as_list_array(self.slots[None]),
            "weights": as_list_array(self.weights.reshape(1, -1)),
        }
        spark.createDataFrame(pa.table({"tags": [self.tags], **arrays})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger written by ``save``."""
        tags, buckets, weights = (
            column[0].values for column in spark.read.parquet(path).toArrow().columns
        )
        return cls(
            tags.to_pylist(),
            buckets.to_numpy(),
            weights.to_numpy().reshape(-1, len(tags)),
        )


def group_by_sentence(values: pa.Array, sentences: pa.ListArray) -> pa.ListArray:
    """Group a flat array of per-word values into one list per sentence."""
    return pa.ListArray.from_arrays(
        pc.subtract(sentences.offsets, sentences.offsets[0]), values
    )


def _hash_features(sentences: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield every word's hash bucket for each feature template. Features outside the sentence boundary are 0."""
    encoded = sentences.flatten().dictionary_encode()
    sent_ids = sentences.value_parent_indices().to_numpy()
    vocabulary = encoded.dictionary.to_pylist()
    word_ids = encoded.indices.to_numpy()
    feature_hashes = {
        name: np.array(
            [zlib.crc32(extractor(word).encode()) for word in vocabulary], np.int64
        )[word_ids]
        for name, extractor in _FEATURE_EXTRACTORS.items()
    }
    for template_id, template in enumerate(_FEATURE_TEMPLATE_WEIGHTS):
        buckets = np.full(len(sent_ids), template_id)
        for name, offset in template:
            positions = np.arange(len(sent_ids)) + offset
            in_sentence = (
                (positions >= 0)
                & (positions < len(sent_ids))
                & (np.roll(sent_ids, -offset) == sent_ids)
            )
            buckets = (
                buckets * 92_821 + np.roll(feature_hashes[name], -offset) * in_sentence
            ) % _N_FEATURE_BUCKETS
        yield buckets
