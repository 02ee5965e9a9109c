"""Reporting intervals: the trailing week, month or year as of a given time, or all time."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from tokentrail.functions.times import as_utc

# Lookback in days for each interval code; None means all time.
INTERVAL_DAYS = {0: 7, 1: 30, 2: 365, 3: None}
ALL_TIME = 3

IntervalCodes = tuple[int, ...]
ALL_CODES = tuple(INTERVAL_DAYS)
RECENT_CODES = ALL_CODES[:ALL_TIME]


@dataclass(frozen=True)
class Intervals:
    """The intervals covered by a report. Each has an inclusive start and no upper bound."""

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    codes: IntervalCodes = ALL_CODES

    def __post_init__(self) -> None:
        all_valid = all(
            type(code) is int and code in INTERVAL_DAYS for code in self.codes
        )
        if not (self.codes and all_valid):
            raise ValueError(
                f"Interval codes must be among {list(INTERVAL_DAYS)}: {self.codes}"
            )
        object.__setattr__(self, "codes", tuple(sorted(set(self.codes))))

    def start(self, code: int) -> datetime | None:
        days = INTERVAL_DAYS[code]
        return None if days is None else as_utc(self.as_of) - timedelta(days=days)

    def contains(self, code: int) -> Column:
        """Return a predicate for sales in the interval; its literal bound allows data skipping."""
        start = self.start(code)
        return lit(True) if start is None else col("sold_at") >= lit(start)

    def restrict(self, sales: DataFrame) -> DataFrame:
        """Filter sales to the widest interval."""
        return sales.filter(self.contains(self.codes[-1]))

    def covering(self) -> Column:
        """Return each sale's interval codes, narrowest first. Assumes `restrict` was applied."""
        # Intervals are nested, so a sale belongs to its narrowest match and every wider interval.
        codes = lit([self.codes[-1]])
        for index in reversed(range(len(self.codes) - 1)):
            enclosing_codes = lit(list(self.codes[index:]))
            codes = when(self.contains(self.codes[index]), enclosing_codes).otherwise(
                codes
            )
        return codes

    def expand(self, sales: DataFrame) -> DataFrame:
        """Explode each sale into one row per matching interval, adding `interval_code`."""
        return self.restrict(sales).withColumn(
            "interval_code", explode(self.covering())
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `interval_code`, for reports that include empty intervals."""
        codes = explode(lit(list(self.codes))).alias("interval_code")
        return spark.range(1, numPartitions=1).select(codes)
