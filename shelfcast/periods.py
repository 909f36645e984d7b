"""Default date ranges and train/test cutoffs for jobs that take date parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive end dates of the train/test split. The test period starts after ``train_end``."""

    train_end: date
    test_end: date

    def __post_init__(self) -> None:
        if self.test_end <= self.train_end:
            raise ValueError("The test days must come after the training days.")


HISTORY = Period(date(2024, 3, 28), date(2024, 6, 25))
EVALUATION_WEEK = Period(date(2024, 6, 26), date(2024, 7, 2))
CUTOFFS = Cutoffs(train_end=date(2024, 6, 18), test_end=date(2024, 6, 24))
