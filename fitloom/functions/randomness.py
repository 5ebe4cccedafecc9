"""Randomness as a hash of a row's identity, so that retries and repartitioning never change a draw."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, xxhash64

from fitloom.functions.columns import ColumnOrName, as_column

Seed = int | str
DEFAULT_SEED = 42


def random_digest(row_id: ColumnOrName, seed: Seed) -> Column:
    """The MD5 digest of ``<seed>:<id>``: a random sort key that any other system can reproduce."""
    return md5(concat(lit(f"{seed}:"), as_column(row_id).cast("string")))


def random_long(*identity: ColumnOrName, seed: Seed) -> Column:
    """Sixty-four random bits per identity; much cheaper than a digest."""
    return xxhash64(lit(str(seed)), *identity)


def random_uniform(*identity: ColumnOrName, seed: Seed) -> Column:
    """A uniform number in [0, 1) per identity."""
    return shiftrightunsigned(random_long(*identity, seed=seed), 11) / float(2**53)


def splitmix64(keys: np.ndarray, draws: np.ndarray | int) -> np.ndarray:
    """Element ``draws`` of the SplitMix64 stream that starts at each 64-bit key. The arguments broadcast."""
    steps = np.atleast_1d(draws).astype(np.uint64) + np.uint64(1)
    bits = keys.view(np.uint64) + steps * np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits
