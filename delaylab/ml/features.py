"""Model inputs, feature encoding and preparation of the labeled flight dataset."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.flights import (
    DAILY_VOLUME_COLUMN,
    filter_departed_flights,
    filter_usable_flights,
    with_calendar_features,
    with_volume,
)
from delaylab.operators.counting import frequency_counts
from delaylab.operators.encoding import Vocabulary, rank_categories
from delaylab.operators.vectors import (
    FEATURE_ARRAY_COLUMN,
    feature_array,
    to_labeled_dataset,
    vector_and_array,
)
from delaylab.parallel import run_concurrently
from delaylab.schema import CATEGORICAL_PREDICTORS, PREDICTORS, TARGET
from delaylab.workspace import scratch_table

# The 17 inputs, in feature vector order.
INPUTS = (*PREDICTORS, "part_of_day", "is_weekend", "season", DAILY_VOLUME_COLUMN)
# Daily volume is unknown until the day ends, so models for the live feed exclude it.
LIVE_INPUTS = tuple(name for name in INPUTS if name != DAILY_VOLUME_COLUMN)
ONE_HOT_INPUTS = ("part_of_day", "season")
CATEGORICAL_INPUTS = (*CATEGORICAL_PREDICTORS, *ONE_HOT_INPUTS)


def input_columns(inputs: Sequence[str]) -> list[str]:
    """Return the name of the column to assemble into the feature vector for each input."""
    suffixes = {
        **dict.fromkeys(CATEGORICAL_PREDICTORS, "_encoded"),
        **dict.fromkeys(ONE_HOT_INPUTS, "_vec"),
    }
    return [name + suffixes.get(name, "") for name in inputs]


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes flights that already have calendar features as feature vectors.

    Codes are indexed by frequency rank, and ``ONE_HOT_INPUTS`` are one-hot encoded with the rarest value dropped.
    Null and unseen codes are encoded too, so the encoder can be applied to any later flights.
    """

    vocabulary: Vocabulary
    inputs: tuple[str, ...] = INPUTS

    @classmethod
    def fit(
        cls,
        flights: DataFrame,
        inputs: Sequence[str] = INPUTS,
        codes_df: DataFrame | None = None,
    ) -> "FeatureEncoder":
        """Rank the categories in ``flights`` by frequency, counting carriers and airports in ``codes_df`` if given."""
        if codes_df is None:
            counts = frequency_counts(flights, CATEGORICAL_INPUTS)
        else:
            counts = frequency_counts(codes_df, CATEGORICAL_PREDICTORS).unionByName(
                frequency_counts(flights, ONE_HOT_INPUTS)
            )
        return cls(Vocabulary(rank_categories(counts)), tuple(inputs))

    @property
    def slots(self) -> list[str]:
        """The input name for each slot of the feature vector."""
        widths = {name: self.vocabulary.n_slots(name) for name in ONE_HOT_INPUTS}
        return [name for name in self.inputs for _ in range(widths.get(name, 1))]

    def only(self, inputs: Sequence[str]) -> "FeatureEncoder":
        """Return a copy of the encoder restricted to ``inputs``."""
        return replace(
            self, inputs=tuple(name for name in self.inputs if name in inputs)
        )

    def encode(self, flights: DataFrame) -> DataFrame:
        """Add a frequency rank column for each of the ``CATEGORICAL_INPUTS``."""
        return self.vocabulary.encode(
            flights, CATEGORICAL_INPUTS, unknown="keep", listed=ONE_HOT_INPUTS
        )

    def with_vector(self, encoded: DataFrame) -> DataFrame:
        """Set ``features`` to an ML vector and add the matching array column. Numeric inputs must not be missing."""
        return self._with_features(encoded, partial(vector_and_array, finite=True))

    def with_array(self, encoded: DataFrame) -> DataFrame:
        """Set ``features`` to a plain array, for storage and for tools other than Spark ML."""
        return self._with_features(
            encoded, lambda df, columns: [feature_array(df, columns)]
        )

    def _with_features(
        self,
        encoded: DataFrame,
        assemble: Callable[[DataFrame, list[str]], list[Column]],
    ) -> DataFrame:
        encoded = encoded.drop("features", FEATURE_ARRAY_COLUMN)
        one_hot_df = self.vocabulary.one_hot(
            encoded, [name for name in ONE_HOT_INPUTS if name in self.inputs]
        )
        return one_hot_df.select(
            *encoded.columns, *assemble(one_hot_df, input_columns(self.inputs))
        )


@dataclass(frozen=True)
class Examples:
    """Training examples: usable flights with derived inputs, a unique ``row_id`` column and the fitted encoder."""

    flights: DataFrame
    row_id: str
    encoder: FeatureEncoder

    @classmethod
    def prepare(
        cls,
        flights: DataFrame,
        row_id: str,
        inputs: Sequence[str] = INPUTS,
        rank_cancelled: bool = False,
    ) -> "Examples":
        """Prepare typed flights for training.

        Frequency ranks and volumes are computed over all departed flights, usable or not. With ``rank_cancelled``,
        cancelled flights also count toward the ranks of carriers and airports.
        """
        departed = with_calendar_features(filter_departed_flights(flights))
        encoder, departed_with_volume = run_concurrently(
            flights.sparkSession,
            lambda: FeatureEncoder.fit(
                departed, inputs, flights if rank_cancelled else None
            ),
            lambda: (
                with_volume(departed) if DAILY_VOLUME_COLUMN in inputs else departed
            ),
        )
        return cls(filter_usable_flights(departed_with_volume), row_id, encoder)

    def labeled(self) -> DataFrame:
        """Return the row ID, the ``features`` vector and ``label``."""
        return to_labeled_dataset(
            self.encoder.with_vector(self.encoder.encode(self.flights)),
            TARGET,
            [self.row_id],
        )

    def labeled_arrays(self) -> DataFrame:
        """Return the same dataset as ``labeled``, with the features as a plain array."""
        return to_labeled_dataset(
            self.encoder.with_array(self.encoder.encode(self.flights)),
            TARGET,
            [self.row_id],
        )

    @contextmanager
    def stored(self, keep: Sequence[str] = ()) -> Iterator[DataFrame]:
        """Materialize ``labeled``, plus the encoded inputs and ``keep`` columns, for the duration of a ``with`` block.

        The temporary table stores plain columns, which are far smaller than vectors, and the vector is assembled
        on read.
        """
        with scratch_table(
            self._encoded(keep), "examples", dictionaries=False
        ) as table:
            yield self.encoder.with_vector(table)

    def unstored(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the same rows as ``stored``, re-encoded on each scan. Cheaper than materializing for a few scans."""
        return self.encoder.with_vector(self._encoded(keep))

    def _encoded(self, keep: Sequence[str]) -> DataFrame:
        input_cols = (
            f"{name}_encoded" if name in CATEGORICAL_INPUTS else name
            for name in self.encoder.inputs
        )
        return self.encoder.encode(self.flights).select(
            self.row_id, *keep, *input_cols, F.col(TARGET).alias("label")
        )
