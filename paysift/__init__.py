"""paysift: payment screening and reconciliation on Spark.

Broker records are decoded, parsed and validated; accepted payments are
classified per user in event time (impossible travel, high value) and routed
to an alert ledger or a validated ledger; the ledgers feed reconciliation and
fraud reports.  Every step is a DataFrame transformation, so the same logic
runs in batch over history and in Structured Streaming over a live topic.
"""

from paysift.config import RuleParams, DEFAULT_RULES

__all__ = ["RuleParams", "DEFAULT_RULES"]
