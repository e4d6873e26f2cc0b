"""Engagement scores, exact rounded ratios and the reaction labels of the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of (reactions, shares, comments) in the engagement score.
ENGAGEMENT_WEIGHTS = (2, 3, 1)
# Weights of the time-of-day activity measure: reactions plus twice the shares.
ACTIVITY_WEIGHTS = (1, 2, 0)

# Reaction labels in tie-break order, with the sentiment each one maps to.
REACTION_SENTIMENTS = [
    ("Love", "Positive"),
    ("Like", "Positive"),
    ("Haha", "Funny / Sarcasm"),
    ("Wow", "Surprise / Shock"),
    ("Sad", "Sad / Empathetic"),
    ("Angry", "Negative"),
]
NO_REACTION_LABEL = "None"
NO_ENGAGEMENT_LABEL = "No Engagement"

# Post length categories: below SHORT_BELOW characters, up to MEDIUM_UP_TO, beyond.
SHORT_BELOW = 50
MEDIUM_UP_TO = 150
SHORT_LABEL = "Short (< 50 chars)"
MEDIUM_LABEL = "Medium (50-150 chars)"
LONG_LABEL = "Long (> 150 chars)"


def engagement_score(reactions: Column, shares: Column, comments: Column,
                     weights: tuple[int, int, int] = ENGAGEMENT_WEIGHTS) -> Column:
    """Weighted sum of reactions, shares and comments, as a BIGINT."""
    terms = [
        term.cast("long") * weight
        for term, weight in zip((reactions, shares, comments), weights)
        if weight != 0
    ]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def round_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """total / count rounded to ``digits`` places, halves away from zero, as a DOUBLE.

    Integer arithmetic keeps the rounding exact: floating point and decimal
    division both misround some halves. NULL when count is not positive.
    """
    scale = 10 ** digits
    total = total.cast("long")
    count = count.cast("long")
    numerator = F.abs(total) * (2 * scale) + count
    quotient = F.call_function("div", numerator, count * 2)
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(scale)))


def _largest(totals: dict[str, Column]) -> Column:
    return F.greatest(*totals.values())


def dominant_reaction(totals: dict[str, Column], total_reactions: Column) -> Column:
    """Label of the largest reaction total; 'None' when there are no reactions.

    ``totals`` maps each label of REACTION_SENTIMENTS to its total; ties go to
    the earlier label.
    """
    largest = _largest(totals)
    label = F.when(total_reactions == 0, F.lit(NO_REACTION_LABEL))
    for name, _ in REACTION_SENTIMENTS:
        label = label.when(largest == totals[name], F.lit(name))
    return label.otherwise(F.lit(NO_REACTION_LABEL))


def dominant_sentiment(totals: dict[str, Column], total_reactions: Column) -> Column:
    """Sentiment of the dominant reaction; 'No Engagement' when there are none."""
    largest = _largest(totals)
    label = F.when(total_reactions == 0, F.lit(NO_ENGAGEMENT_LABEL))
    for name, sentiment in REACTION_SENTIMENTS:
        label = label.when(largest == totals[name], F.lit(sentiment))
    return label.otherwise(F.lit(NO_ENGAGEMENT_LABEL))


def length_category(length: Column) -> Column:
    """Short, Medium or Long; a NULL length (no text) counts as Long."""
    return (
        F.when(length < SHORT_BELOW, F.lit(SHORT_LABEL))
        .when(length <= MEDIUM_UP_TO, F.lit(MEDIUM_LABEL))
        .otherwise(F.lit(LONG_LABEL))
    )
