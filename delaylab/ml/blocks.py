"""Store training data as cached blocks of binned rows, using one or two bytes per feature."""

import math
from binascii import a2b_base64
from collections.abc import Iterable, Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.ml.bundles import batches_to_numpy, drawn_rows
from delaylab.workspace import scratch_table

BLOCK_ROWS = 200_000
# Every pass over the blocks incurs per-task startup overhead. This many rows take about 100 MB.
MAX_ROWS_PER_TASK = 3_500_000
# Smaller tasks justify their startup overhead only on cores that would otherwise be idle.
TARGET_ROWS_PER_TASK = 1_000_000
# Features with few bins are packed into one column, up to this many distinct codes.
MAX_SHARED_CODES = 256
# As in MLlib, bin thresholds are quantiles of a sample of max_bins ** 2 rows, with this minimum sample size.
MIN_QUANTILE_ROWS = 10_000
SAMPLE_HASH_RANGE = 2**32
# Larger tables need a smaller fraction for quantiles. The presample contains every sample up to this fraction.
PRESAMPLE_FRACTION = 0.01


class Block(NamedTuple):
    """A batch of rows, stored as one code array per ``Bins`` column plus the labels."""

    columns: list[np.ndarray]
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> "Block":
        return Block(
            [column.take(indices) for column in self.columns], self.labels.take(indices)
        )


class Bins:
    """Per-feature bin definitions and the layout that packs bin indices into code columns.

    ``sizes`` holds the bin counts. Numeric features are binned by ``thresholds``; each category is its own bin.
    """

    def __init__(self, sizes: Sequence[int], thresholds: dict[int, np.ndarray]) -> None:
        self.sizes, self.thresholds = sizes, thresholds
        self.widths = []
        self.column_of = {}
        self._stride_of = {}
        for feature in sorted(range(len(sizes)), key=sizes.__getitem__):
            if not self.widths or self.widths[-1] * sizes[feature] > MAX_SHARED_CODES:
                self.widths.append(1)
            self.column_of[feature], self._stride_of[feature] = (
                len(self.widths) - 1,
                self.widths[-1],
            )
            self.widths[-1] *= sizes[feature]
        self.code_types = [np.min_scalar_type(width - 1) for width in self.widths]
        # The histogram slice that holds each column's codes.
        self.cells = [
            slice(end - width, end)
            for width, end in zip(self.widths, np.cumsum(self.widths).tolist())
        ]
        self.bin_of_code = {
            feature: np.arange(self.widths[column])
            // self._stride_of[feature]
            % sizes[feature]
            for feature, column in self.column_of.items()
        }

    def encode(self, values: np.ndarray) -> list[np.ndarray]:
        """Bin a matrix of shape (rows, features) and return the packed code columns."""
        return self.pack(
            starmap(self._bin, enumerate(np.ascontiguousarray(values.T))), len(values)
        )

    def pack(
        self, bins_by_feature: Iterable[np.ndarray], n_rows: int
    ) -> list[np.ndarray]:
        """Pack per-feature bin indices into code columns."""
        codes = [np.zeros(n_rows, dtype) for dtype in self.code_types]
        for feature, bin_indices in enumerate(bins_by_feature):
            column = codes[self.column_of[feature]]
            column += bin_indices.astype(column.dtype) * self._stride_of[feature]
        return codes

    def sum_by_bin(self, histograms: np.ndarray, feature: int) -> np.ndarray:
        """Aggregate per-code histograms of a feature's packed column into per-bin histograms of that feature."""
        return histograms.reshape(
            len(histograms), -1, self.sizes[feature], self._stride_of[feature]
        ).sum(axis=(1, 3))

    def _bin(self, feature: int, values: np.ndarray) -> np.ndarray:
        low = values.min(initial=0)
        high = values.max(initial=0)
        if feature not in self.thresholds:
            if low < 0 or high >= self.sizes[feature]:
                raise ValueError(
                    f"feature {feature} holds a value that is none of its categories"
                )
            return values
        # For small integers, such as clock times and minutes, use a lookup table to avoid a binary search per row.
        if (
            max(-low, high) < len(values)
            and ((int_values := values.astype(np.intp)) == values).all()
        ):
            return np.searchsorted(
                self.thresholds[feature], np.arange(low, high + 1)
            ).take(int_values - int(low))
        return np.searchsorted(self.thresholds[feature], values)


def is_sampled(lot: Column, fraction: float, seed: int) -> Column:
    """Return whether a row is in the quantile sample. A larger fraction yields a superset of a smaller one."""
    return (
        F.pmod(F.xxhash64(lot, F.lit(seed)), SAMPLE_HASH_RANGE)
        < fraction * SAMPLE_HASH_RANGE
    )


def find_bins(
    df: DataFrame,
    n_rows: int,
    category_counts: Sequence[int],
    max_bins: int,
    seed: int,
    presample_df: DataFrame | None = None,
) -> Bins:
    """Compute bins from the ``values`` array and row hash ``lot``. Numeric features have a category count of 0.

    Rows may be bundled. Duplicates are sampled together, so the fraction grows if there are too few distinct rows.
    ``presample_df``, a ``PRESAMPLE_FRACTION`` sample with the same seed, avoids a full scan of a large table.
    """

    def compute_thresholds(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        thresholds = _compute_quantile_thresholds(
            counts["value"].to_numpy(), counts["n"].to_numpy(), max_bins
        )
        return pa.table(
            {
                "feature": counts["feature"][:1],
                "cuts": pa.array([thresholds], pa.list_(pa.float64())),
            }
        )

    numeric_features = [
        feature for feature, size in enumerate(category_counts) if size == 0
    ]
    target_rows = max(max_bins**2, MIN_QUANTILE_ROWS)
    fraction, cuts = target_rows / n_rows, None
    while cuts is None:
        source_df = (
            df
            if presample_df is None or fraction > PRESAMPLE_FRACTION
            else presample_df
        )
        sampled_df = drawn_rows(source_df, lambda lot: is_sampled(lot, fraction, seed))
        distinct_df = sampled_df.groupBy("lot", "values").agg(F.count("*").alias("n"))
        with scratch_table(distinct_df.drop("lot"), "quantiles") as staged_df:
            if (n_distinct := staged_df.count()) < target_rows / 2 and fraction < 1:
                fraction *= target_rows / max(n_distinct, 1)
                continue
            exploded_df = staged_df.select(
                F.posexplode("values").alias("feature", "value"), "n"
            )
            counts_df = (
                exploded_df.filter(F.col("feature").isin(numeric_features))
                .groupBy("feature", "value")
                .agg(F.sum("n").alias("n"))
            )
            cuts = dict(
                counts_df.groupBy("feature")
                .applyInArrow(compute_thresholds, "feature int, cuts array<double>")
                .collect()
            )
    sizes = [
        size or len(cuts[feature]) + 1 for feature, size in enumerate(category_counts)
    ]
    return Bins(
        sizes, {feature: np.array(cuts[feature]) for feature in numeric_features}
    )


def build_binned_blocks(
    df: DataFrame, n_rows: int, bins: Bins, n_concurrent: int = 1
) -> RDD:
    """Convert plain or bundled rows of ``values`` and ``label`` into an RDD of (block ID, ``Block``) pairs.

    The row hash ``lot`` determines a row's block and position, so neither depends on the partitioning or the cluster.
    ``n_concurrent`` is the number of such tables that share the cluster's cores.
    """
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_cores = min(
        n_cores, max(math.ceil(n_cores / n_concurrent), n_rows // TARGET_ROWS_PER_TASK)
    )
    n_tasks = min(n_blocks, n_cores * math.ceil(n_rows / MAX_ROWS_PER_TASK / n_cores))
    column_dtypes = {
        f"column{index}": dtype for index, dtype in enumerate(bins.code_types)
    }
    record_dtype = np.dtype(
        [("lot", np.int64), ("label", np.float64), *column_dtypes.items()]
    )

    def encode_records(
        row_hashes: np.ndarray, values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        values = values.reshape(len(row_hashes), len(bins.sizes))
        if not (np.isfinite(values).all() and np.isfinite(labels).all()):
            raise ValueError("features and labels must be finite")
        return np.rec.fromarrays(
            [row_hashes, labels, *bins.encode(values)], dtype=record_dtype
        )

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _concat_record_chunks(
            starmap(encode_records, batches_to_numpy(batches))
        ):
            task_ids, chunks = zip(
                *_group_records_by_key(records, records["lot"] % n_blocks % n_tasks)
            )
            yield pa.record_batch(
                {
                    "task": pa.array(task_ids, pa.int32()),
                    "part": [chunk.tobytes() for chunk in chunks],
                }
            )

    def assemble_blocks(rows: Iterable) -> Iterator[tuple[int, Block]]:
        records = np.frombuffer(
            b"".join(a2b_base64(row.part) for row in rows), record_dtype
        )
        for block_id, group in _group_records_by_key(
            records, records["lot"] % n_blocks
        ):
            group = group.take(group["lot"].argsort())
            yield block_id, Block(
                [group[name].copy() for name in column_dtypes], group["label"].copy()
            )

    partitioned_df = df.mapInArrow(
        partition_records, "task int, part binary"
    ).repartitionById(n_tasks, "task")
    # Use base64 because converting to an RDD re-encodes binary data byte by byte, whereas ASCII text is just copied.
    return partitioned_df.select(F.base64("part").alias("part")).rdd.mapPartitions(
        assemble_blocks
    )


def select_features(
    bins: Bins, blocks: RDD, features: Sequence[int]
) -> tuple[Bins, RDD]:
    """Project the bins and the (block ID, ``Block``) pairs onto the given features."""
    thresholds = {
        new: bins.thresholds[old]
        for new, old in enumerate(features)
        if old in bins.thresholds
    }
    selected_bins = Bins([bins.sizes[old] for old in features], thresholds)

    def repack_block(block: Block) -> Block:
        bins_by_feature = (
            bins.bin_of_code[old].take(block.columns[bins.column_of[old]])
            for old in features
        )
        return Block(
            selected_bins.pack(bins_by_feature, len(block.labels)), block.labels
        )

    return selected_bins, blocks.mapValues(repack_block)


def _compute_quantile_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints that split sorted distinct values into at most ``max_bins`` bins of roughly equal frequency."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative = counts.cumsum()
    ranks = np.arange(1, max_bins)
    nearest = np.searchsorted(
        (cumulative[:-1] + cumulative[1:]) / 2,
        ranks * cumulative[-1] / max_bins,
        side="right",
    )
    # If a frequent value spans several quantiles, shift the duplicate thresholds to the following values.
    indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[indices[indices < len(midpoints)]]


def _concat_record_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_rows := n_rows + len(chunk)) >= BLOCK_ROWS:
            yield np.frombuffer(b"".join(buffer), chunk.dtype)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.frombuffer(b"".join(buffer), buffer[0].dtype)


def _group_records_by_key(
    records: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    # Narrow integer keys sort in linear time, and a stable sort keeps each group's reads in memory order.
    sizes = np.bincount(keys)
    order = keys.astype(np.min_scalar_type(len(sizes))).argsort(kind="stable")
    unique_keys = np.flatnonzero(sizes)
    for key, indices in zip(
        unique_keys.tolist(), np.split(order, sizes[unique_keys].cumsum())
    ):
        yield key, records.take(indices)
