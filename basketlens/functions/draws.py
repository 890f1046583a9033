"""Deterministic pseudorandom numbers derived from row keys, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    substring,
    xxhash64,
)


def uniform_draw(seed: int, *keys: str | Column) -> Column:
    """Return a uniform value in [0, 1): the first 8 hex digits of the MD5 of ``seed:key:...``, divided by 2^32.

    MD5 is widely available, so other tools can reproduce a split based on it.
    """
    digest = md5(concat_ws(":", lit(seed), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def assign_shard(n_shards: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a uniformly distributed shard id in ``[0, n_shards)``."""
    return pmod(xxhash64(*keys), lit(n_shards)).cast("int")


def explode_shard_ids(n_shards: int | Column) -> Column:
    """Explode each row into one row per shard id that ``assign_shard`` can return."""
    return explode(sequence(lit(0), (lit(n_shards) - 1).cast("int")))
