"""Defaults of the check-in interpretation and report rendering.

Every job takes these as parameters; the values here are the defaults the
chat bot and its keyboard were built around.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Keyword rules in priority order. The first keyword found in a message
# (case-sensitive substring) names its habit; each keyword is the habit name.
DEFAULT_RULES: tuple[str, ...] = ("gym", "leer", "ingles", "dormir")

# Habits valued as done (1) / not done (0) by the presence of the success mark.
DEFAULT_DONE_HABITS: tuple[str, ...] = ("gym", "leer", "ingles")

# Habit whose value is a number read from the message (hours of sleep).
DEFAULT_MEASURED_HABIT = "dormir"

# Habits whose month-close value is the mean over logged days instead of the sum.
DEFAULT_AVERAGED_HABITS: tuple[str, ...] = ("dormir",)

# Success mark (U+2705 WHITE HEAVY CHECK MARK).
SUCCESS_MARK = "✅"

# Users' local time zone (fixed UTC-3, no daylight saving since 2009).
LOCAL_TIME_ZONE = "America/Argentina/Buenos_Aires"

# The daily refresh works on the month of (local now - 6 hours);
# the month close works on the month of (UTC now - 5 days).
PROGRESS_LAG_HOURS = 6
CLOSE_LAG_DAYS = 5

# Value recorded in raw_events.data_source for chat updates.
DATA_SOURCE = "telegram"

# Report mail subject and bar colours (year to date, current month).
REPORT_SUBJECT = "\U0001F680 Tu Reporte Mensual de Hábitos"
YEAR_COLOR = "#ff8c00"
MONTH_COLOR = "#4C72B0"

# Declared column domains of the stored tables.
VALUE_LIMIT = "999.99"  # NUMERIC(5,2)
RATIO_LIMIT = 1000  # a rounded ratio must stay below this in absolute value

# Dimensions joined by broadcast must stay below this many rows; larger ones
# fall back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Message interpretation parameters."""

    keywords: tuple[str | tuple[str, str], ...] = DEFAULT_RULES
    done_habits: tuple[str, ...] = DEFAULT_DONE_HABITS
    measured_habit: str = DEFAULT_MEASURED_HABIT
    mark: str = SUCCESS_MARK
    time_zone: str = LOCAL_TIME_ZONE
    truncate: bool = True


@dataclass(frozen=True)
class Scoring:
    """Month-close parameters."""

    averaged_habits: tuple[str, ...] = field(default=DEFAULT_AVERAGED_HABITS)


DEFAULT_RULES_CONFIG = Rules()
DEFAULT_SCORING = Scoring()
