"""Feature engineering jobs: derived features, encodings, the labeled dataset and train/test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.flights import (
    CALENDAR_FEATURES,
    DAILY_VOLUME_COLUMN,
    filter_departed_flights,
    get_unique_departed_legs,
    filter_usable_flights,
    with_airport_volume,
    with_calendar_features,
    with_previous_leg,
    with_volume,
)
from delaylab.ml.features import (
    CATEGORICAL_INPUTS,
    ONE_HOT_INPUTS,
    Examples,
    input_columns,
)
from delaylab.operators.cleaning import drop_missing
from delaylab.operators.encoding import (
    Vocabulary,
    prior_period_target_means,
    label_encode,
    one_hot_encode,
)
from delaylab.operators.lookup import join_lookup
from delaylab.operators.moments import column_moments
from delaylab.operators.power import apply_powers, fit_yeo_johnson
from delaylab.operators.splitting import is_test_row, is_test_bucket, key_bucket
from delaylab.parallel import parallel_map
from delaylab.reporting import (
    PREVIEW_ROWS,
    resolve_output_folder,
    write_report,
    result_table,
)
from delaylab.schema import (
    CATEGORICAL_PREDICTORS,
    REQUIRED_COLUMNS,
    SCHEDULE_KEY,
    SCHEDULED_DATE,
    TARGET,
)
from delaylab.sources.flight_files import read_flights
from delaylab.sources.lines import write_files
from delaylab.sources.tables import read_table
from delaylab.workspace import create_run_folder, scratch_folder, materialize_parquet

SKEWED_COLUMNS = ("dep_delay", "distance", "crs_elapsed_time")


def derive_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive part of day, weekend flag, season, date key and daily volume for each departed flight."""
    flights = with_volume(
        with_calendar_features(
            filter_departed_flights(read_table(spark, data_dir, "flights"))
        )
    )
    return flights.select("flight_id", *CALENDAR_FEATURES, DAILY_VOLUME_COLUMN)


def airport_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures in each flight's origin airport and scheduled hour, a finer-grained congestion measure."""
    flights = with_airport_volume(
        filter_departed_flights(read_table(spark, data_dir, "flights"))
    )
    return flights.select("flight_id", "origin", "scheduled_hour", "hourly_departures")


def aircraft_previous_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the departure delay of the aircraft's previous leg on the same day to capture delay propagation."""
    flights = with_previous_leg(
        filter_departed_flights(read_table(spark, data_dir, "flights"))
    )
    lag_columns = ("previous_crs_dep_time", "previous_dep_delay")
    return flights.select(
        "flight_id", "tail_num", "crs_dep_time", "leg_no", *lag_columns
    )


def usual_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode origin, destination and flight number with their mean arrival delay on earlier days."""
    flights = filter_departed_flights(read_table(spark, data_dir, "flights"))
    group_keys = {
        "origin": ["origin"],
        "dest": ["dest"],
        "service": ["unique_carrier", "flight_num"],
    }
    enriched, feature_columns = flights, []
    for name, keys in group_keys.items():
        renames = {"n": f"n_{name}", "mean": f"{name}_delay"}
        prior_means = prior_period_target_means(
            flights, TARGET, keys, SCHEDULED_DATE
        ).withColumnsRenamed(renames)
        enriched = join_lookup(enriched, prior_means, [*keys, *SCHEDULED_DATE]).fillna(
            0, [renames["n"]]
        )
        feature_columns += renames.values()
    return enriched.select("flight_id", *feature_columns)


def transform_skewed_variables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Yeo-Johnson transform to each skewed column, and compare skewness and kurtosis before and after.

    The transformed flights are written to ``<output>/transformed``.
    """
    flights = filter_departed_flights(read_table(spark, data_dir, "flights")).select(
        "flight_id", *SKEWED_COLUMNS, TARGET
    )
    powers = fit_yeo_johnson(flights, SKEWED_COLUMNS)
    output = resolve_output_folder(spark, output, "transform_skewed_variables")
    transformed = materialize_parquet(
        apply_powers(flights, powers), f"{output}/transformed"
    )

    def compute_shape_stats(df: DataFrame, stage: str) -> DataFrame:
        stat_columns = (
            F.col(name).alias(f"{name}_{stage}") for name in ("skewness", "kurtosis")
        )
        return column_moments(df, SKEWED_COLUMNS).select(
            "column_name", "n", *stat_columns
        )

    power_rows = (
        {"column_name": name, "power": powers.get(name)} for name in SKEWED_COLUMNS
    )
    stats_before = compute_shape_stats(flights, "before")
    stats_after = compute_shape_stats(transformed, "after")
    summary = result_table(spark, power_rows, "column_name string, power double").join(
        stats_before, "column_name"
    )
    return summary.join(stats_after, ["column_name", "n"])


def prepare_flight_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full preprocessing pipeline on the raw files, writing a preview report for each stage.

    Encodings and volumes are computed over all departed flights; rows missing a delay or distance are dropped last.
    """
    output = resolve_output_folder(spark, output, "prepare_flight_files")
    with scratch_folder(spark, "files") as folder:
        write_files(read_table(spark, data_dir, "flight_lines"), folder)
        departed = materialize_parquet(
            filter_departed_flights(read_flights(spark, folder)), f"{output}/flights"
        )

    derived = with_volume(with_calendar_features(departed))
    vocabulary = Vocabulary.fit(with_calendar_features(departed), CATEGORICAL_INPUTS)
    encoded = vocabulary.one_hot(
        vocabulary.encode(derived, CATEGORICAL_INPUTS, unknown="null"), ONE_HOT_INPUTS
    )
    base_columns = [
        *(name for name in departed.columns if name not in CATEGORICAL_PREDICTORS),
        *input_columns(CATEGORICAL_PREDICTORS),
    ]
    prepared = encoded.select(
        *base_columns,
        "is_weekend",
        "flight_date",
        DAILY_VOLUME_COLUMN,
        "season_vec",
        "part_of_day_vec",
    )
    stages = {
        "encoded_preview": encoded.select(*base_columns),
        "derived_preview": derived.select(*CALENDAR_FEATURES, DAILY_VOLUME_COLUMN),
        "one_hot_preview": prepared,
    }
    parallel_map(
        spark,
        lambda name: write_report(output, name, stages[name].limit(PREVIEW_ROWS)),
        stages,
    )
    return drop_missing(prepared, REQUIRED_COLUMNS)


def label_encode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode carrier and airport codes by frequency rank over all flights, including cancelled ones."""
    return label_encode(
        read_table(spark, data_dir, "flights").select(
            "flight_id", *CATEGORICAL_PREDICTORS
        ),
        CATEGORICAL_PREDICTORS,
        unknown="null",
    )


def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flight's season and part of day as arrays, dropping the least frequent category."""
    columns = ("season", "part_of_day")
    flights = with_calendar_features(
        filter_departed_flights(read_table(spark, data_dir, "flights"))
    )
    return one_hot_encode(
        flights.select("flight_id", *columns), columns, unknown="null"
    )


def encode_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary on historical flights, then encode new departures; unseen codes get the next index."""
    path = f"{create_run_folder(spark, 'encoder')}/vocabulary"
    Vocabulary.fit(
        filter_departed_flights(read_table(spark, data_dir, "flights")),
        CATEGORICAL_PREDICTORS,
    ).save(path)

    vocabulary = Vocabulary.load(spark, path)
    legs = vocabulary.encode(
        get_unique_departed_legs(
            read_table(spark, data_dir, "departures"), CATEGORICAL_PREDICTORS
        ),
        CATEGORICAL_PREDICTORS,
        unknown="keep",
    )
    n_unknown = sum(
        (F.col(f"{name}_encoded") == vocabulary.size(name)).cast("int")
        for name in CATEGORICAL_PREDICTORS
    )
    return legs.drop(*CATEGORICAL_PREDICTORS).withColumn("n_unknown", n_unknown)


def build_labeled_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable flight's 17 model inputs as a feature array, labeled with its raw arrival delay."""
    return Examples.prepare(
        read_table(spark, data_dir, "flights"), "flight_id"
    ).labeled_arrays()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random 20% of the usable flights as test rows, matching the holdout set used by the models.

    The operator of the same name returns the two splits as separate training and test DataFrames.
    """
    flights = filter_usable_flights(
        filter_departed_flights(read_table(spark, data_dir, "flights"))
    )
    return flights.select(
        "flight_id",
        F.col(TARGET).alias("label"),
        _split_label(is_test_row("flight_id")),
    )


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights 80/20 by schedule key, so the split is reproducible in any system and duplicates stay together."""
    flights = filter_departed_flights(
        read_table(spark, data_dir, "flights")
    ).withColumn("bucket", key_bucket(SCHEDULE_KEY))
    return flights.select(
        "flight_id", "bucket", _split_label(is_test_bucket(F.col("bucket")))
    )


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train").alias("side")
