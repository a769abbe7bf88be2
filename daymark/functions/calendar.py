"""Calendar features derived from the day number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    get,
    lit,
    pmod,
    raise_error,
    when,
)

DAYS_PER_WEEK = 7


def week_index(day: Column, anchor_day: int = 61, anchor_week: int = 3) -> Column:
    """Return the week number, where week ``anchor_week`` starts on ``anchor_day``."""
    return (floor((day - anchor_day) / DAYS_PER_WEEK) + anchor_week).cast("int")


def weekday(day: Column) -> Column:
    """Return the day of the week, from 0 to 6."""
    return pmod(day, lit(DAYS_PER_WEEK)).cast("int")


def cycle_phase(
    code: Column, day: Column, cycle: Sequence[int], strict: bool = False
) -> Column:
    """Map a code that rotates through ``cycle`` to a weekday-independent flag.

    Returns 1 if the code matches the weekday's entry and 0 if it matches the next entry. Any other code
    returns null, or fails the job if ``strict`` is set.
    """
    cycle_codes = lit([*cycle, cycle[0]])
    day_of_week = weekday(day)
    phase = when(code == get(cycle_codes, day_of_week), 1).when(
        code == get(cycle_codes, day_of_week + 1), 0
    )
    if strict:
        return phase.otherwise(
            raise_error(
                format_string("Code %s is not listed for weekday %s", code, day_of_week)
            )
        )
    return phase


def recency_weight(
    day: Column, first_day: int, base: float = 0.9, step: float = 0.01
) -> Column:
    """Return a sample weight that equals ``base`` on ``first_day`` and increases by ``step`` per day."""
    return base + step * (day - first_day)
