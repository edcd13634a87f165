"""Net Promoter Score (NPS) expressions over a survey answer's ``score``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Standard NPS ranges (inclusive) on the 0-10 "would you recommend us?" scale.
DETRACTOR_SCORES = (0, 6)
PASSIVE_SCORES = (7, 8)
PROMOTER_SCORES = (9, 10)


def is_detractor() -> Column:
    """Return whether the score is in the detractor range."""
    return col("score").between(*DETRACTOR_SCORES)


def is_promoter() -> Column:
    """Return whether the score is in the promoter range."""
    return col("score").between(*PROMOTER_SCORES)


def is_attributable() -> Column:
    """Return whether the answer has a valid score and a non-null user ID and timestamp."""
    is_valid_score = col("score").between(DETRACTOR_SCORES[0], PROMOTER_SCORES[1])
    return is_valid_score & col("userid").isNotNull() & col("created_at").isNotNull()


def nps_contribution() -> Column:
    """Return 1 for a promoter, -1 for a detractor and 0 otherwise. The mean is the NPS."""
    return when(is_promoter(), 1).when(is_detractor(), -1).otherwise(0)


def nps_category() -> Column:
    """Return the score's NPS category, or null if the score is out of range."""
    return (
        when(is_detractor(), "detractor")
        .when(col("score").between(*PASSIVE_SCORES), "passive")
        .when(is_promoter(), "promoter")
    )
