"""Decision flags and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decision spellings the marts recognize, and the flag column of each.
DECISION_FLAGS = {
    "is_approved": "approved",
    "is_rejected": "rejected",
    "is_manual_review": "manual_review",
}
RECOGNIZED_DECISIONS = list(DECISION_FLAGS.values())

# Risk bands by credit score: 720 and up low, 620 and up medium, otherwise high.
LOW_RISK_MIN_SCORE = 720
MEDIUM_RISK_MIN_SCORE = 620


def decision_flags(status) -> dict[str, Column]:
    """0/1 flags by exact, case-sensitive match; a NULL or unknown status gives 0 in all three."""
    status = F.col(status) if isinstance(status, str) else status
    return {
        name: F.when(status == value, F.lit(1)).otherwise(F.lit(0)).cast("int")
        for name, value in DECISION_FLAGS.items()
    }


def risk_band(score) -> Column:
    """low / medium / high band of a credit score; NULL for a NULL score."""
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(score >= LOW_RISK_MIN_SCORE, "low")
            .when(score >= MEDIUM_RISK_MIN_SCORE, "medium")
            .when(score.isNotNull(), "high"))
