"""Column expressions shared by the operators; all are built-in Spark functions."""

from ripplestat.functions.clock import hour_of_day, weekday_name, wall_clock_micros
from ripplestat.functions.parsing import parse_int_text, parse_time_text, strip_space
from ripplestat.functions.scoring import (
    ACTIVITY_WEIGHTS,
    ENGAGEMENT_WEIGHTS,
    dominant_reaction,
    dominant_sentiment,
    engagement_score,
    length_category,
    round_ratio,
)

__all__ = [
    "ACTIVITY_WEIGHTS",
    "ENGAGEMENT_WEIGHTS",
    "dominant_reaction",
    "dominant_sentiment",
    "engagement_score",
    "hour_of_day",
    "length_category",
    "parse_int_text",
    "parse_time_text",
    "round_ratio",
    "strip_space",
    "wall_clock_micros",
    "weekday_name",
]
