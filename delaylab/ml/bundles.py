"""Storage for ``lot``, ``values`` and ``label`` rows, packed into bundles of thousands per table row.

Parquet and Arrow add overhead for each value that Spark passes them, and a bundle's whole matrix is a single value.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from delaylab.workspace import scratch_folder

# ``narrow`` stores every feature as int16, and ``wide`` stores doubles for the features where that cast is lossy.
BUNDLE_SCHEMA = "n_rows bigint, lots array<bigint>, labels binary, narrow binary, is_wide array<boolean>, wide binary"
PRESAMPLE_SCHEMA = "shortlist array<struct<lot: bigint, values: array<double>>>"
# Readers load a whole row group into memory, and by default the writer only checks its size every 100 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}
# Skip dictionaries and statistics: hashes and matrices rarely repeat, and no scan filters on them.
PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


@contextmanager
def bundled(rows: DataFrame) -> Iterator[DataFrame]:
    """Pack the rows losslessly into a temporary table of bundles that lasts for the ``with`` block.

    If there is a ``group`` column, each bundle also stores its row count per group, for ``read_group_sizes``.
    Rows flagged ``is_shortlisted`` are also stored separately, for ``read_presample``.
    """
    schema = StructType.fromDDL(
        f"{BUNDLE_SCHEMA}, {PRESAMPLE_SCHEMA}"
        if "is_shortlisted" in rows.columns
        else BUNDLE_SCHEMA
    )
    if "group" in rows.columns:
        schema.add("groups", ArrayType(rows.schema["group"].dataType)).add(
            "group_sizes", ArrayType(LongType())
        )
    with scratch_folder(rows.sparkSession, "bundles") as temp_dir:
        rows.mapInArrow(_encode_bundles, schema).write.options(
            **SMALL_ROW_GROUP_OPTIONS, **PLAIN_ENCODING_OPTIONS
        ).parquet(f"{temp_dir}/table")
        yield rows.sparkSession.read.schema(schema).parquet(f"{temp_dir}/table")


def read_group_sizes(bundles: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``group`` from the stored counts, without decoding the bundles."""
    partial_counts = bundles.select(F.inline(F.arrays_zip("groups", "group_sizes")))
    return partial_counts.groupBy(F.col("groups").alias("group")).agg(
        F.sum("group_sizes").alias("n_rows")
    )


def read_presample(bundles: DataFrame) -> DataFrame:
    """Return the ``lot`` and ``values`` of the presampled rows, without reading the other rows."""
    return bundles.select(F.inline("shortlist"))


def batches_to_numpy(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sampling keys (``lot``), a rows-by-features matrix and labels from batches of plain rows or bundles."""
    for batch in filter(len, batches):
        if "lots" in batch.column_names:
            yield from (
                _decode_bundle(bundle, slice(None))
                for bundle in batch.to_struct_array()
            )
        else:
            values = (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(batch["values"][0]))
            )
            yield batch["lot"].to_numpy(), values, batch["label"].to_numpy(
                zero_copy_only=False
            )


def drawn_rows(rows: DataFrame, is_drawn: Callable[[Column], Column]) -> DataFrame:
    """Return the ``lot`` and ``values`` of each plain or bundled row whose sampling key satisfies ``is_drawn``."""

    def decode_sampled_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.to_struct_array():
                sampling_keys, values, _ = _decode_bundle(
                    bundle, np.flatnonzero(bundle["drawn"].values)
                )
                yield pa.record_batch(
                    {
                        "lot": sampling_keys,
                        "values": pa.array(list(values), pa.list_(pa.float64())),
                    }
                )

    if "lots" not in rows.columns:
        return rows.filter(is_drawn(F.col("lot"))).select("lot", "values")
    return rows.withColumn("drawn", F.transform("lots", is_drawn)).mapInArrow(
        decode_sampled_rows, "lot bigint, values array<double>"
    )


def _encode_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ((sampling_keys, values, labels),) = batches_to_numpy([batch])
        feature_columns = np.ascontiguousarray(values.T)
        with np.errstate(invalid="ignore"):
            int16_columns = feature_columns.astype(np.int16)
        needs_double = (int16_columns != feature_columns).any(axis=1)
        yield pa.record_batch(
            {
                "n_rows": [len(sampling_keys)],
                "lots": [sampling_keys],
                "labels": [labels.tobytes()],
                "narrow": [int16_columns.tobytes()],
                "is_wide": [needs_double],
                "wide": [feature_columns[needs_double].tobytes()],
                **{
                    name: pa.ListArray.from_arrays([0, len(items)], items)
                    for name, items in _build_summary_columns(batch)
                },
            }
        )


def _build_summary_columns(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    if "is_shortlisted" in batch.column_names:
        yield "shortlist", batch.select(["lot", "values"]).filter(
            batch["is_shortlisted"]
        ).to_struct_array()
    if "group" in batch.column_names:
        yield from zip(
            ("groups", "group_sizes"), batch["group"].value_counts().flatten()
        )


def _decode_bundle(
    bundle: pa.StructScalar, rows: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def read_matrix(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(bundle[name].as_buffer(), dtype).reshape(
            -1, bundle["n_rows"].as_py()
        )[:, rows]

    feature_columns = read_matrix("narrow", np.int16).astype(float)
    feature_columns[np.flatnonzero(bundle["is_wide"].values)] = read_matrix(
        "wide", float
    )
    return (
        bundle["lots"].values.to_numpy()[rows],
        feature_columns.T,
        read_matrix("labels", float)[0],
    )
