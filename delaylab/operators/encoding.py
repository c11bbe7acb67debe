"""Categorical encoding: frequency-ranked labels, one-hot arrays and group counts."""

from collections.abc import Sequence
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.functions.numbers import nan_to_null
from delaylab.operators.cleaning import drop_missing
from delaylab.operators.counting import frequency_counts
from delaylab.operators.lookup import join_lookup, skew_aware_join, estimate_row_bytes
from delaylab.operators.ranking import running_total
from delaylab.operators.reshape import quoted

# How to handle a null or unseen category: fail the job, return null, or assign the next free index.
UnknownPolicy = Literal["error", "null", "keep"]

# Columns with at most this many categories can be encoded with literals in the query plan instead of a join.
MAX_LISTED_CODES = 8


def rank_categories(counts_df: DataFrame) -> DataFrame:
    """Add each category's ``code_index`` to the output of ``frequency_counts``. The null category gets a null index.

    Index 0 is a column's most frequent category, and ties are broken in code-point order.
    """
    is_not_null = F.col("code").isNotNull()
    weighted_df = counts_df.withColumn("_weight", is_not_null.cast("bigint"))
    ranked_df = running_total(
        weighted_df, ["column_name"], [F.desc("n_rows"), "code"], "_weight"
    )
    return ranked_df.select(
        *counts_df.columns,
        F.when(is_not_null, F.col("n_before").cast("double")).alias("code_index"),
    )


class _CategorySummary(NamedTuple):
    n_codes: int = 0
    n_bytes: int = 0
    commonest: Sequence[str] = ()


class Vocabulary:
    """A mapping from category to frequency rank for one or more columns.

    The ranks are kept in a DataFrame and applied with a join, so column cardinality is not limited.
    """

    def __init__(self, ranks_df: DataFrame) -> None:
        self.frequencies = ranks_df
        self.ranks = ranks_df.filter(F.col("code").isNotNull())

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        return cls(rank_categories(frequency_counts(df, columns)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.ranks.write.parquet(path)

    def size(self, column: str) -> int:
        """Return the number of categories in a column."""
        return self._extent(column).n_codes

    def n_slots(self, column: str) -> int:
        """Return the length of a column's one-hot array."""
        return max(self.size(column) - 1, 0)

    def encode(
        self,
        df: DataFrame,
        columns: Sequence[str],
        unknown: UnknownPolicy = "error",
        listed: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``<column>_encoded``, with nominal metadata so that trees treat it as unordered.

        ``listed`` names the low-cardinality columns that can be encoded inline, without a join.
        """
        for name in columns:
            n_categories = self.size(name)
            index = F.coalesce(
                "_index", _unknown_category_index(unknown, name, n_categories)
            )
            nominal_metadata = {
                "ml_attr": {
                    "type": "nominal",
                    "num_vals": n_categories + (unknown == "keep"),
                }
            }
            indexed_df = self._indexed(df, name, name in listed)
            df = indexed_df.select(
                "*", index.alias(f"{name}_encoded", metadata=nominal_metadata)
            ).drop("_index")
        return df

    def one_hot(self, encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_vec`` to the output of ``encode``: an array with a 1 at the category's rank.

        The least frequent category is dropped and encodes as all zeros, as do unknown categories under ``keep``.
        """
        vectors = []
        for name in columns:
            index, n_slots = quoted(f"{name}_encoded"), self.n_slots(name)
            indicators_sql = ", ".join(
                f"IF({index} = {slot}, 1D, 0D)" for slot in range(n_slots)
            )
            vector = F.expr(
                f"IF({index} IS NULL, NULL, CAST(array({indicators_sql}) AS array<double>))"
            )
            vectors.append(vector.alias(f"{name}_vec", metadata={"n_slots": n_slots}))
        return encoded_df.select("*", *vectors)

    def _indexed(self, df: DataFrame, column: str, allow_inline: bool) -> DataFrame:
        code = F.col(column).cast("string")
        summary = self._extent(column)
        if allow_inline and 0 < summary.n_codes <= MAX_LISTED_CODES:
            rank_exprs = (
                F.when(code == category, float(rank))
                for rank, category in enumerate(summary.commonest)
            )
            return df.withColumn("_index", F.coalesce(*rank_exprs))
        lookup_df = self.ranks.filter(F.col("column_name") == column).selectExpr(
            "code AS _code", "code_index AS _index"
        )
        keyed_df = df.withColumn("_code", code)
        return skew_aware_join(
            keyed_df,
            lookup_df,
            ["_code"],
            "left",
            n_bytes=summary.n_bytes,
            by_hash=True,
        ).drop("_code")

    def _extent(self, column: str) -> _CategorySummary:
        return self._extents.get(column, _CategorySummary())

    @cached_property
    def _extents(self) -> dict[str, _CategorySummary]:
        top_entry = F.when(
            F.col("code_index") < MAX_LISTED_CODES, F.struct("code_index", "code")
        )
        top_codes = F.sort_array(F.collect_list(top_entry))["code"]
        summary_df = self.ranks.groupBy("column_name").agg(
            F.count("*"), F.sum(estimate_row_bytes(self.ranks)), top_codes
        )
        return {name: _CategorySummary(*stats) for name, *stats in summary_df.collect()}


def label_encode(
    df: DataFrame, columns: Sequence[str], unknown: UnknownPolicy = "error"
) -> DataFrame:
    """Replace each column with ``<column>_encoded``, the frequency rank of its value in ``df``."""
    return Vocabulary.fit(df, columns).encode(df, columns, unknown).drop(*columns)


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], unknown: UnknownPolicy = "error"
) -> DataFrame:
    """Replace each column with ``<column>_vec``, a one-hot array ordered by category frequency in ``df``."""
    vocabulary = Vocabulary.fit(df, columns)
    one_hot_df = vocabulary.one_hot(vocabulary.encode(df, columns, unknown), columns)
    return one_hot_df.drop(*columns, *(f"{name}_encoded" for name in columns))


def add_group_count(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, the number of rows with the same ``keys``. Null keys match each other.

    Aggregating and joining back avoids repartitioning the rows. A window would shuffle each group to a single task.
    """
    return join_lookup(
        df, df.groupBy(*keys).agg(F.count("*").alias(output_column)), keys, by_hash=True
    )


def prior_period_target_means(
    df: DataFrame, target: str, keys: Sequence[str], period_columns: Sequence[str]
) -> DataFrame:
    """Return, per key and period, the ``n`` and ``mean`` of the key's target over all strictly earlier periods.

    This is a leakage-free target encoding. Rows with a missing key or period are excluded. Rows are
    pre-aggregated by period, so even a hot key's window has only one row per period.
    """
    target_value = nan_to_null(target)
    valid_df = drop_missing(df, [*keys, *period_columns])
    totals_df = valid_df.groupBy(*keys, *period_columns).agg(
        F.count(target_value).alias("n_values"), F.sum(target_value).alias("total")
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(*period_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior = F.zeroifnull(F.sum("n_values").over(prior_window))
    return totals_df.select(
        *keys,
        *period_columns,
        n_prior.alias("n"),
        F.try_divide(F.sum("total").over(prior_window), n_prior).alias("mean"),
    )


def _unknown_category_index(
    unknown: UnknownPolicy, column: str, n_categories: int
) -> Column:
    match unknown:
        case "keep":
            return F.lit(float(n_categories))
        case "null":
            return F.lit(None)
        case "error":
            return F.raise_error(f"{column} holds a null or unseen code")
    raise ValueError(f"unknown must be 'error', 'null' or 'keep', not {unknown!r}")
