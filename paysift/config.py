"""Screening parameters and the fixed names shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Verdicts a classified payment can carry; a clean payment carries none.
HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"

# Names of the two ledgers a screened payment is routed to.
ALERT_LEDGER = "fraud_alerts"
VALIDATED_LEDGER = "validated_transactions"

# Reject reasons, in the order they are tested: a record gets the first that applies.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_AMOUNT = "bad_amount"
TOO_LONG = "too_long"
REJECT_REASONS = (MALFORMED_JSON, MISSING_FIELD, BAD_TIMESTAMP, BAD_AMOUNT, TOO_LONG)

# Ledger column limits (characters are Unicode code points).
MAX_USER_ID_CHARS = 32
MAX_TEXT_CHARS = 128
MAX_REASON_CHARS = 64
# Amounts are stored as NUMERIC(14, 2): the absolute value in cents must stay below 10^12.
AMOUNT_LIMIT = 10**12

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class RuleParams:
    """One screening parameter set.

    high_value_threshold: amounts strictly above it are high value.
    travel_window_seconds: largest gap to the previous payment that still counts as
        impossible travel when the country changed (both ends included).
    state_ttl_minutes: event-time idle time after which a stream drops a user's state.
    watermark_minutes: allowed lateness of event time in streams.
    """

    high_value_threshold: float = 5000.0
    travel_window_seconds: int = 600
    state_ttl_minutes: int = 20
    watermark_minutes: int = 15

    def __post_init__(self) -> None:
        if self.travel_window_seconds < 0 or self.watermark_minutes < 0:
            raise ValueError("travel window and watermark must not be negative")
        # A user evicted from stream state must never hide a travel pair.
        if self.state_ttl_minutes * 60 < self.travel_window_seconds:
            raise ValueError("state_ttl_minutes must cover the travel window")

    @property
    def travel_window_micros(self) -> int:
        return self.travel_window_seconds * MICROS_PER_SECOND


DEFAULT_RULES = RuleParams()

# Default width of the time buckets that split one user's history across tasks.
# A hot account is spread over as many tasks as it has buckets; only the last row
# of each bucket is carried to the next one.
DEFAULT_BUCKET_SECONDS = 3600
