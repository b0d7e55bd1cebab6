"""Reproducible key-based draws.

A row's uniform number comes from its key and a seed only, so samples and splits do not depend on partitioning,
task retries or row order, and repeated rows (equal keys) always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_prefix_int(key, seed) -> Column:
    """The first 8 hex digits of md5(key || ':' || seed) read as an unsigned 32-bit integer."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(key, seed) -> Column:
    """A uniform number in [0, 1) determined by the key and the seed."""
    return hash_prefix_int(key, seed) / F.lit(TWO_POW_32)
