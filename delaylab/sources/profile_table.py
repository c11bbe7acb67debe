"""Persisted column statistics, updated incrementally by period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators.moments import column_moments, cumulative_moments
from delaylab.sources.batches import BatchTable


class ProfileTable:
    """Stores column moments per period (such as a year), from which cumulative statistics are derived."""

    def __init__(
        self, spark: SparkSession, path: str, period_column: str, columns: Sequence[str]
    ) -> None:
        self._table = BatchTable(spark, path)
        self._period = period_column
        self._columns = columns

    def periods(self) -> list:
        """Return the stored periods in ascending order."""
        if not self._table.batches():
            return []
        return sorted(
            row[0]
            for row in self._table.read().select(self._period).distinct().collect()
        )

    def add(self, df: DataFrame) -> None:
        """Append moments for complete periods. Rows with a null or already stored period are filtered at the scan."""
        period = F.col(self._period)
        new_rows = df.filter(period.isNotNull() & ~period.isin(self.periods()))
        self._table.append(column_moments(new_rows, self._columns, [self._period]))

    def cumulative(self) -> DataFrame:
        """Return statistics per period and column over all rows up to and including that period."""
        return cumulative_moments(self._table.read(), self._period)
