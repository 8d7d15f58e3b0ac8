"""Seeded shuffles, train/validation/test splits and mini-batches.

Order comes from an MD5 digest of the seed and the sample key, never from
``rand`` or ``randomSplit``, so the split does not depend on partitioning,
input order or retries. Positions are computed with bucketed ranking
(:mod:`sphaera.operators.ranking`): no single task sorts a whole feature set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.functions.hashing import hex_bucket, md5_key
from sphaera.functions.schema import input_width
from sphaera.operators.ranking import rank_by_buckets

HEX_BUCKET_DIGITS = 4


def shuffle_positions(df: DataFrame, group_cols: list[str], key: str, prefix: str, rank_col: str = "position") -> DataFrame:
    """0-based position of each row within ``group_cols``, ordered by md5(prefix || key), then key.

    The digest is no column: it is computed anew where rows are ordered, which is cheaper than shuffling its text.
    """
    digest = md5_key(prefix, key)
    return rank_by_buckets(df, group_cols, hex_bucket(digest, HEX_BUCKET_DIGITS), [digest, F.col(key)], rank_col)


def split_label(position: str, n: str, train_size: float = 0.7, test_size: float = 0.2) -> Column:
    """The split of a 0-based shuffled position among ``n`` rows: training rows first, test rows last."""
    size = F.col(n).cast("double")
    a = F.floor(F.lit(float(train_size)) * size)
    t = F.ceil((size - a) * F.lit(test_size / (1.0 - train_size)))
    return F.when(F.col(position) < a, "train").when(F.col(position) >= size - t, "test").otherwise("val")


def split_samples(clean: DataFrame, train_size: float = 0.7, test_size: float = 0.2, seed: int = 42, carry: Sequence[str] = ()) -> DataFrame:
    """Assign every clean sample to 'train', 'val' or 'test' within its feature set.

    With n rows in a feature set: a = floor(train_size·n) train rows first,
    then t = ceil((n − a)·test_size/(1 − train_size)) test rows last, and
    validation between, all in double precision. The columns in ``carry`` go
    along with their sample, so that nothing has to be joined back.
    """
    keyed = clean.select("sample_id", "dataset", *carry)
    positioned = shuffle_positions(keyed, ["dataset"], "sample_id", f"{seed}:")
    sizes = keyed.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    return positioned.join(F.broadcast(sizes), "dataset").select(
        "sample_id", "dataset", split_label("position", "_n", train_size, test_size).alias("split"), F.col("position").cast("long"), *carry
    )


def assign_minibatches(splits: DataFrame, batch_size: int = 512, epoch: int = 1, seed: int = 42) -> DataFrame:
    """Mini-batch ids for one epoch.

    Training rows are reshuffled each epoch by md5(seed:epoch:sample_id);
    validation and test rows keep their split order. The last batch of each
    split may be short.
    """
    train = shuffle_positions(
        splits.where(F.col("split") == "train").select("dataset", "split", "sample_id"),
        ["dataset", "split"], "sample_id", f"{seed}:{epoch}:", "_rank",
    )
    held = splits.where(F.col("split") != "train").select(
        "dataset", "split", "sample_id", "position"
    )
    # Held-out positions are contiguous after the training rows, so their rank is an offset.
    first = held.groupBy("dataset", "split").agg(F.min("position").alias("_first"))
    held_ranked = held.join(first, ["dataset", "split"]).select(
        "dataset", "split", "sample_id", (F.col("position") - F.col("_first")).alias("_rank")
    )
    both = train.unionByName(held_ranked)
    return both.select(
        "dataset", "split", "sample_id",
        F.floor(F.col("_rank") / F.lit(batch_size)).cast("long").alias("batch_id"),
        F.pmod(F.col("_rank"), F.lit(batch_size)).cast("int").alias("batch_pos"),
    )


def split_sizes(splits: DataFrame) -> DataFrame:
    """Rows per feature set and split, and the column count (features plus the target)."""
    return splits.groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "dataset", "split", "n_rows", (input_width("dataset") + F.lit(1)).cast("int").alias("n_columns")
    )


def preview_samples(clean: DataFrame, splits: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each split in shuffled order.

    Validation and test positions are contiguous ranges, so the first rows of
    every split are found from the split's smallest position, with a filter
    that keeps at most ``n`` rows per split before any join.
    """
    first = splits.groupBy("dataset", "split").agg(F.min("position").alias("_first"))
    head = splits.join(F.broadcast(first), ["dataset", "split"]).where(F.col("position") < F.col("_first") + F.lit(n))
    return clean.select("sample_id", "f_1").join(F.broadcast(head), "sample_id").select("dataset", "split", "position", "sample_id", "f_1")

