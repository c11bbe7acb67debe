"""Streaming ingestion of raw flight files."""

from pyspark.sql import DataFrame, SparkSession

from delaylab.flights import filter_departed_flights
from delaylab.schema import REQUIRED_COLUMNS
from delaylab.sources.flight_files import stream_flights


def cleaned_flight_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream departed flights with a non-null delay and distance from files arriving in ``folder``."""
    return filter_departed_flights(
        stream_flights(spark, folder), complete_in=REQUIRED_COLUMNS
    )
