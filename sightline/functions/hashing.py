"""Repeatable randomness: a row's lot depends on its key and the seed, never on its partition."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, pmod, substring, xxhash64

SEED = 42


def seeded_digest(key: str, seed: int = SEED) -> Column:
    """The hex MD5 digest of '<seed>:<key>', which any other tool can reproduce."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def digest_word(digest: Column, word: int) -> Column:
    """The ``word``-th group of eight hex digits, from 0, as an unsigned integer."""
    return conv(substring(digest, 8 * word + 1, 8), 16, 10).cast("long")


def bucket(key: str, buckets: int | Column) -> Column:
    """An evenly spread number from 0 to ``buckets - 1`` that a retried task computes again."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")
