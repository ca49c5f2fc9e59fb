"""Deterministic, hash-based data splits.

A row's split depends on a hash of its key and the seed, not on its position. Assignments are therefore stable across
task retries and file layout changes, rows with the same key get the same split, and no shuffle is needed.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 42
TRAIN = "train"
TEST = "test"
VALIDATION = "validation"

# Each pass of the radix select for the n-th smallest hash extends the hash prefix by up to 12 bits.
_IGNORED_BITS = (52, 40, 28, 16, 4, 0)
_SORTABLE_DRAWS = 100_000


def random_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for about ``test_fraction`` of the keys, otherwise ``train``.

    Adding rows never changes existing assignments.
    """
    uniform = shiftrightunsigned(_seeded_hash(key, seed), 11) / 2**53
    return df.withColumn("split", when(uniform < test_fraction, TEST).otherwise(TRAIN))


def exact_split(
    df: DataFrame, key: str, validation_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``validation`` for exactly ``validation_fraction`` of the rows (rounded up), otherwise ``train``.

    ``key`` must be a unique integer column; distinct integers hash to distinct values, so there are no ties.
    """
    key_hash = _seeded_hash(key, seed)
    threshold = _find_hash_threshold(
        df.select(key_hash.alias("draw")), Fraction(str(validation_fraction))
    )
    return df.withColumn(
        "split", when(key_hash <= lit(threshold), VALIDATION).otherwise(TRAIN)
    )


def with_fold_id(df: DataFrame, key: str, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, a hash-based fold ID in ``[0, n_folds)``."""
    return df.withColumn(
        "fold", pmod(_seeded_hash(key, seed), lit(n_folds)).cast("int")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def _find_hash_threshold(hashes_df: DataFrame, fraction: Fraction) -> int | None:
    """Return the exact ``fraction`` quantile of the hashes, using successive histograms of at most 4,096 bins."""
    rank = None
    for bits in _IGNORED_BITS:
        prefix = shiftright("draw", bits)
        bins = sorted(hashes_df.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(bin_count for _, bin_count in bins))
        if rank == 0:
            return None
        for bin_prefix, bin_count in bins:
            if rank <= bin_count:
                break
            rank -= bin_count
        hashes_df = hashes_df.filter(prefix == bin_prefix)
        if bin_count <= _SORTABLE_DRAWS:
            return hashes_df.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0]
    return bin_prefix
