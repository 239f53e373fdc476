"""Repeatable pseudo-random ranks that do not depend on partitioning.

A row's rank key is a 64-bit hash of a salt, a seed and the row's key, so
the same seed always picks the same rows however the data is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(key: Column, seed: int, salt: str) -> Column:
    """Signed 64-bit hash of (salt, seed, key); uniform over users."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), key)
