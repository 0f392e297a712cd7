"""Hashes, and the splits, folds and random draws made from the hash of a row's key.

A draw made from the key is the same in every run, in every file layout and in every retry of a
task, so a lost executor cannot move a comment from one side of a split to the other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyword.settings import NUM_FOLDS, SEED, TRAIN_FRACTION

TRAIN = "train"
TEST = "test"

SPLIT_BUCKETS = 10_000


def md5_bucket(value: Column, buckets: int) -> Column:
    """The first eight hex digits of the value's MD5, as a number, modulo `buckets`."""
    number = F.conv(F.substring(F.md5(value), 1, 8), 16, 10).cast("bigint")
    return (number % buckets).cast("int")


def sha256_digest(text: Column) -> Column:
    """A text's SHA-256 in 44 characters, to shuffle in its place where only equality matters."""
    return F.base64(F.unhex(F.sha2(text, 256)))


def uniform_draw(*keys: Column, seed: int = SEED) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def split_name(in_training: Column) -> Column:
    """'train' where the condition holds, else 'test'."""
    return F.when(in_training, TRAIN).otherwise(TEST)


def stable_split(
    key: Column, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """'train' or 'test' by an MD5 rule that any other system can reproduce."""
    bucket = md5_bucket(F.concat(F.lit(f"{seed}:"), key), SPLIT_BUCKETS)
    return split_name(bucket < round(train_share * SPLIT_BUCKETS))


def random_split(
    key: Column, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """'train' with probability `train_share`, else 'test', drawn independently for each key."""
    return split_name(uniform_draw(key, seed=seed) < train_share)


def stable_fold(key: Column, seed: int = SEED) -> Column:
    """The key's fold, from 0 to `FOLDS` - 1, independent of its split."""
    return md5_bucket(F.concat(F.lit(f"fold:{seed}:"), key), NUM_FOLDS)


def is_train() -> Column:
    """Whether the row's `split` column marks it as a training row."""
    return F.col("split") == TRAIN
