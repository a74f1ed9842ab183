"""Configuration for a warehouse build."""

from dataclasses import dataclass
from datetime import date

from meterhouse.schemas import PERIOD


@dataclass(frozen=True)
class Limits:
    """Maximum duration and distance of a valid trip. Both limits are inclusive."""

    max_minutes: float = 1440
    max_miles: float = 500


@dataclass(frozen=True)
class Settings:
    """Settings that control a warehouse build.

    Stored periods are rebuilt only when they are reloaded, so applying changes to ``limits`` or
    ``rank_within_period`` to existing periods requires a full refresh.

    Attributes:
        limits: Thresholds for the duration and distance validation rules.
        first_day: First day of the calendar dimension.
        last_day: Last day of the calendar dimension, inclusive.
        rank_within_period: Deduplicate trips within each period only. Otherwise deduplication
            spans all periods built together, and an out-of-period duplicate in a file that was
            loaded later takes precedence over the original trip.
    """

    limits: Limits = Limits()
    first_day: date = date(2025, 1, 1)
    last_day: date = date(2027, 12, 31)
    rank_within_period: bool = False

    @property
    def rank_within(self) -> tuple[str, ...]:
        """Additional partition columns used when ranking duplicate trips."""
        return (PERIOD,) if self.rank_within_period else ()
