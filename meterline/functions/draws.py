"""Deterministic hash-based sampling and splitting.

Unlike ``rand`` and ``randomSplit``, hashing a key does not depend on partitioning. Results are
reproducible across clusters, recomputations and task retries, so samples and splits need no
cache, sort or shuffle. Rows with the same key always get the same assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from meterline import settings
from meterline.columns import DISTANCE, DROPOFF_TIME, FARE, PICKUP_TIME
from meterline.functions.trips import get_id_columns


def content_key(trips: DataFrame) -> list[str]:
    """Return a trip's key columns: its id (if present), timestamps, fare and distance."""
    return [*get_id_columns(trips), PICKUP_TIME, DROPOFF_TIME, FARE, DISTANCE]


def uniform_hash(salt: str, seed: int, key: Sequence[str]) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key), 11) / float(2**53)


def is_sampled(
    key: Sequence[str], seed: int, fraction: float = settings.SAMPLE_FRACTION
) -> Column:
    """True with probability ``fraction``."""
    return uniform_hash("sample", seed, key) < fraction


def fold(
    key: Sequence[str], seed: int = settings.SPLIT_SEED, num_folds: int = settings.FOLDS
) -> Column:
    """Return a uniformly distributed cross-validation fold from 0 to ``num_folds - 1``."""
    return (uniform_hash("fold", seed, key) * num_folds).cast("int")


def assign_fold(
    key: Sequence[str],
    seed: int = settings.SPLIT_SEED,
    train_fraction: float = settings.TRAIN_FRACTION,
    num_folds: int = settings.FOLDS,
) -> Column:
    """Return the fold for training rows, or null for rows held out for testing."""
    return when(
        uniform_hash("split", seed, key) < train_fraction, fold(key, seed, num_folds)
    )
