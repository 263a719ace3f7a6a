"""Column expressions shared by the operators."""

from lendspark.functions.messages import documents_count, payload_bytes, payload_text, processed_at
from lendspark.functions.numeric import exact_avg, exact_sum, rate, round_half_up
from lendspark.functions.times import (
    iso_zoned_time,
    is_strict_local_time,
    strict_local_date,
    strict_local_month,
    strict_local_time,
    utc_date,
    utc_hour_start,
)
from lendspark.functions.status import decision_flags, risk_band

__all__ = [
    "documents_count", "exact_avg", "exact_sum", "payload_bytes", "payload_text", "processed_at",
    "decision_flags", "is_strict_local_time", "iso_zoned_time", "rate", "risk_band",
    "round_half_up", "strict_local_date", "strict_local_month", "strict_local_time",
    "utc_date", "utc_hour_start",
]
