"""Evaluation of parameter sets and refunds of disputes, against plain Python."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from paysift.config import RuleParams
from paysift.operators import disputes
from paysift.sources import tables


def test_refunds_equal_settling_one_by_one(spark):
    # Payments and disputes made up for the test.
    draw, start = random.Random(6), datetime(2026, 5, 10)
    at = lambda: start + timedelta(minutes=draw.randrange(60))
    amount = lambda: Decimal(draw.choice([-5, 0, 10, 10, 20, 30]))
    payments = [(tx, f"U{draw.randrange(3)}", at(), amount()) for tx in range(60)]
    cases = [
        (k, draw.choice([None, draw.randrange(70)]), f"U{draw.randrange(3)}", at(), amount(), draw.choice(["fraud_confirmed"] * 4 + ["rejected", None]), draw.choice([None, at()]))
        for k in range(150)
    ]
    found, settled = {}, {}
    for case in cases:
        dispute, msg, user, opened, claim, outcome, closed = case
        if outcome != "fraud_confirmed":
            continue
        if msg is not None:
            match = [p for p in payments if p[0] == msg]
        else:
            match = sorted((p for p in payments if (p[1], p[3]) == (user, claim) and p[2] <= opened), key=lambda p: (p[2], p[0]))[-1:]
        found[dispute] = match[0] if match else None
    want = {}
    for case in sorted(cases, key=lambda c: (c[6] is None, c[6] or start, c[0])):
        if case[0] in found:
            paid = found[case[0]]
            left = paid[3] - settled.get(paid[0], 0) if paid else 0
            refund = max(min(case[4], left), 0)
            if paid:
                settled[paid[0]] = settled.get(paid[0], 0) + refund
            how = "none" if paid is None else "search" if case[1] is None else "reference"
            want[case[0]] = (paid and paid[0], how, case[2], case[4], paid and paid[3], refund)
    frame = spark.createDataFrame(cases, "dispute_id long, msg_id long, user_id string, opened_at timestamp, disputed_amount decimal(14,2), outcome string, closed_at timestamp")
    paid = spark.createDataFrame(payments, "tx_id long, user_id string, event_ts timestamp, amount decimal(14,2)")
    got = {row.dispute_id: tuple(row)[1:] for row in disputes.dispute_refunds(frame, paid).collect()}
    assert got == want
