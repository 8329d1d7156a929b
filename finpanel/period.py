"""The analysis period, from which all date bounds are derived."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

FIRST_DAY_SETTING = "spark.finpanel.firstDay"
LAST_DAY_SETTING = "spark.finpanel.lastDay"


@dataclass(frozen=True)
class Period:
    """Date range from the start of a year to the end of the latest quarter with data."""

    first_day: dt.date = dt.date(2010, 1, 1)
    last_day: dt.date = dt.date(2024, 6, 30)

    @classmethod
    def of(cls, spark: SparkSession) -> Period:
        """Read the period from the session config, so that adding a quarter needs no code change."""
        defaults = {FIRST_DAY_SETTING: cls.first_day, LAST_DAY_SETTING: cls.last_day}
        return cls(
            *(
                dt.date.fromisoformat(spark.conf.get(key, str(day)))
                for key, day in defaults.items()
            )
        )

    @property
    def days(self) -> tuple[dt.date, dt.date]:
        """The date bounds as ``(first_day, last_day)``."""
        return self.first_day, self.last_day

    @property
    def whole_years(self) -> tuple[dt.date, dt.date]:
        """The date bounds, with the end extended to December 31 of the final year."""
        return self.first_day, dt.date(self.last_day.year, 12, 31)

    @property
    def open_quarters(self) -> list[str]:
        """The labels of the final year's quarters to date, or an empty list if the period ends in Q4."""
        num_quarters = (self.last_day.month + 2) // 3 % 4
        return [
            f"{self.last_day.year}-Q{quarter + 1}" for quarter in range(num_quarters)
        ]

    def first_difference(self, other: Period) -> dt.date | None:
        """Return the earliest date on which the periods differ in coverage or open quarters, or None if equal."""
        if self.first_day != other.first_day:
            return min(self.first_day, other.first_day)
        if self.last_day == other.last_day:
            return None
        changed_quarters = set(self.open_quarters) ^ set(other.open_quarters)
        quarter_starts = (
            dt.date(int(label[:4]), 3 * int(label[-1]) - 2, 1)
            for label in changed_quarters
        )
        return min(
            [min(self.last_day, other.last_day) + dt.timedelta(1), *quarter_starts]
        )
