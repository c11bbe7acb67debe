"""Pairwise correlations for columns with missing values.

Spark ML's correlation matrix requires complete rows, and one ``corr`` aggregate per pair is slow and
fails on a constant column. Instead, a few matrix products compute partial sums for all pairs in each
Arrow batch, and Spark merges the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.operators.reshape import quoted
from delaylab.reporting import result_table

# Merge function for each partial aggregate. The suffixes _a and _b refer to the two columns of a pair.
_MERGE_FUNCTIONS = {
    **dict.fromkeys(
        ("n", "products", "sum_a", "sum_b", "squares_a", "squares_b"), "sum"
    ),
    **dict.fromkeys(("low_a", "low_b"), "min"),
    **dict.fromkeys(("high_a", "high_b"), "max"),
}
_PEARSON_SQL = """try_divide(
    products - sum_a * sum_b / n, sqrt(squares_a - sum_a * sum_a / n) * sqrt(squares_b - sum_b * sum_b / n)
)"""


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n`` rows in which both are present.

    Missing values in other columns are ignored (pairwise deletion). The correlation is null if either column is constant.
    """
    names = np.array(sorted(columns))
    numeric_exprs = [f"nanvl(CAST({quoted(name)} AS double), NULL)" for name in names]
    # Mean-centre the values before summing. Raw sums would lose the variance of large values to rounding error.
    means = np.array(
        [
            df.selectExpr(
                *(f"coalesce(avg({expr}), 0)" for expr in numeric_exprs)
            ).first()
        ]
    ).T
    idx_a, idx_b = np.triu_indices(len(names), k=1)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_present = ~np.isnan(values)
            weights = is_present.astype(float)
            centred = np.where(is_present, values - means, 0.0)
            masked_values = [values.compress(mask, axis=1) for mask in is_present]
            # Entry [i, j] aggregates column j over the rows in which column i is present.
            column_stats = {
                "sum": weights @ centred.T,
                "squares": weights @ np.square(centred).T,
                "low": np.array(
                    [
                        np.fmin.reduce(subset, axis=1, initial=np.inf)
                        for subset in masked_values
                    ]
                ),
                "high": np.array(
                    [
                        np.fmax.reduce(subset, axis=1, initial=-np.inf)
                        for subset in masked_values
                    ]
                ),
            }
            pair_stats = {
                "n": (weights @ weights.T)[idx_a, idx_b],
                "products": (centred @ centred.T)[idx_a, idx_b],
            }
            for name, matrix in column_stats.items():
                pair_stats |= {
                    f"{name}_a": matrix[idx_b, idx_a],
                    f"{name}_b": matrix[idx_a, idx_b],
                }
            yield pa.record_batch(
                {"column_a": names[idx_a], "column_b": names[idx_b], **pair_stats}
            )

    key_schema = "column_a string, column_b string"
    partial_df = df.selectExpr(*numeric_exprs).mapInArrow(
        aggregate_batches,
        ", ".join([key_schema, *(f"{name} double" for name in _MERGE_FUNCTIONS)]),
    )
    pair_rows = (
        {"column_a": name_a, "column_b": name_b}
        for name_a, name_b in zip(names[idx_a], names[idx_b])
    )
    all_pairs_df = result_table(df.sparkSession, pair_rows, key_schema)
    grouped = partial_df.unionByName(all_pairs_df, allowMissingColumns=True).groupBy(
        *all_pairs_df.columns
    )
    return grouped.agg(
        *(
            F.expr(f"{merge_fn}({name}) AS {name}")
            for name, merge_fn in _MERGE_FUNCTIONS.items()
        )
    ).selectExpr(
        *all_pairs_df.columns,
        "CAST(coalesce(n, 0) AS bigint) AS n",
        f"IF(low_a < high_a AND low_b < high_b, greatest(least({_PEARSON_SQL}, 1), -1), NULL) AS correlation",
    )
