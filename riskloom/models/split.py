"""Stratified train/test split and cross-validation folds with exact sizes.

Within each class, customers are ordered by a seeded hash of their ID. The lowest hashes form the
test set and the rest are split into folds. Fitting only computes the boundary hashes, so assigning
a customer is a comparison and the labelled table is never sorted or shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    left,
    lit,
    md5,
    row_number,
    when,
)

from riskloom.functions.names import column
from riskloom.schemas import CUSTOMER_ID, LABEL

TEST_FRACTION = 0.2
NUM_FOLDS = 3
SEED = 42

# Hash prefix length. Rows are counted in 4,096 uniform buckets per class.
_BUCKET_DIGITS = 3


@dataclass(frozen=True)
class StratifiedSplit:
    """Each fold's exclusive lower hash bound per class, or an empty string if unbounded."""

    fold_starts: Mapping[int, tuple[str, ...]]
    seed: int
    key: str
    train_rows: int
    test_rows: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        test_fraction: float = TEST_FRACTION,
        num_folds: int = NUM_FOLDS,
        seed: int = SEED,
        key: str = CUSTOMER_ID,
    ) -> Self:
        hashes_df = labelled_df.select(
            LABEL, _shuffle_key(seed, key).alias("hash")
        ).withColumn("bucket", concat_ws(":", LABEL, left("hash", lit(_BUCKET_DIGITS))))
        buckets: dict[int, list[tuple[str, int]]] = {}
        for row in (
            hashes_df.groupBy(LABEL, "bucket")
            .count()
            .toArrow()
            .sort_by("bucket")
            .to_pylist()
        ):
            buckets.setdefault(row[LABEL], []).append((row["bucket"], row["count"]))

        class_sizes = {
            label: sum(count for _, count in counts)
            for label, counts in buckets.items()
        }
        test_sizes = allocate_test_sizes(class_sizes, test_fraction)
        boundaries = {
            label: [
                _locate_rank(
                    test_sizes[label] + (size - test_sizes[label]) * fold // num_folds,
                    buckets[label],
                )
                for fold in range(num_folds)
            ]
            for label, size in class_sizes.items()
        }
        boundary_hashes = _get_hashes_at_ranks(
            hashes_df, [pos for positions in boundaries.values() for pos in positions]
        )
        fold_starts = {
            label: tuple(boundary_hashes.get(pos, "") for pos in positions)
            for label, positions in boundaries.items()
        }
        test_rows = sum(test_sizes.values())
        return cls(
            fold_starts, seed, key, sum(class_sizes.values()) - test_rows, test_rows
        )

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Add ``split_name`` (train or test) and ``fold_no`` (null for test rows)."""
        fold_no = lit(None).cast("int")
        for label, starts in self.fold_starts.items():
            for fold, start in enumerate(starts):
                is_after_start = (col(LABEL) == label) & (col("_hash") > start)
                fold_no = when(is_after_start, fold).otherwise(fold_no)
        return (
            labelled_df.withColumn("_hash", _shuffle_key(self.seed, self.key))
            .withColumn("fold_no", fold_no)
            .withColumn(
                "split_name", when(isnull("fold_no"), "test").otherwise("train")
            )
            .drop("_hash")
        )

    def train(self, labelled_df: DataFrame) -> DataFrame:
        """Return the training rows with their ``fold_no``."""
        return self.assign(labelled_df.filter(~self._is_test())).drop("split_name")

    def test(self, labelled_df: DataFrame) -> DataFrame:
        return labelled_df.filter(self._is_test())

    def _is_test(self) -> Column:
        max_test_hash = lit("")
        for label, starts in self.fold_starts.items():
            max_test_hash = when(col(LABEL) == label, starts[0]).otherwise(
                max_test_hash
            )
        return _shuffle_key(self.seed, self.key) <= max_test_hash


def allocate_test_sizes(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate ``test_fraction`` of all rows, rounded up, across classes by largest remainder."""
    total_rows = sum(class_sizes.values())
    test_rows = ceil(total_rows * Fraction(str(test_fraction)))
    quotas = {
        label: divmod(test_rows * size, total_rows)
        for label, size in class_sizes.items()
    }
    unallocated = test_rows - sum(base_size for base_size, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :unallocated
    ]
    return {
        label: base_size + (label in rounded_up_labels)
        for label, (base_size, _) in quotas.items()
    }


def _shuffle_key(seed: int, key: str) -> Column:
    return md5(concat(lit(f"{seed}:"), column(key)))


def _locate_rank(rank: int, buckets: Sequence[tuple[str, int]]) -> tuple[str, int]:
    """Return the bucket containing a 1-based rank, and the rank within that bucket."""
    for bucket, count in buckets[:-1]:
        if rank <= count:
            return bucket, rank
        rank -= count
    return buckets[-1][0], rank


def _get_hashes_at_ranks(
    hashes_df: DataFrame, positions: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], str]:
    """Return the hash at each (bucket, rank) position, sorting only the requested buckets."""
    rank = row_number().over(Window.partitionBy("bucket").orderBy("hash"))
    rows = (
        hashes_df.filter(col("bucket").isin([bucket for bucket, _ in positions]))
        .withColumn("rank", rank)
        .filter(col("rank").isin([rank for _, rank in positions]))
        .collect()
    )
    return {(row.bucket, row.rank): row.hash for row in rows}
