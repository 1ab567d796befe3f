"""Nightly screening against a full screening of all that had arrived by each day. All payments are made up for the tests."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from helpers import payment, records_df

from paysift.plans import nightly

DAY = datetime(2026, 5, 10, tzinfo=timezone.utc)


def verdicts(payments):
    found, before = {}, {}
    for user, at, tx, place, amount in sorted(payments):
        last = before.get(user)
        travel = last and last[1] != place and at - last[0] <= 600
        found[tx] = "IMPOSSIBLE_TRAVEL" if travel else "HIGH_VALUE" if amount > 5000 else None
        before[user] = (at, place)
    return found


def test_runs_equal_full_screenings(spark):
    draw = random.Random(8)
    payments, rows = [], []
    for tx in range(240):
        user, at = f"U{draw.randrange(6)}", draw.randrange(0, 20_000, 50)
        place, amount, day = draw.choice(["Peru", "India"]), draw.choice([10.0, 9000.0]), draw.randrange(3)
        payments.append((day, (user, at, tx, place, amount)))
        clock = (DAY + timedelta(seconds=at)).strftime("%H:%M:%S")
        rows.append(payment(tx, user, clock, "x", amount, place, arrival=DAY + timedelta(days=day, hours=6, seconds=tx)))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records_df(spark, [*rows, rows[5]]).write.parquet(f"{folder}/early/tx_messages.parquet")

    journal = nightly.incremental_screening(spark, f"{folder}/early", f"{folder}/out")
    got = {(row.run_day, row.tx_id): (row.old_reason, row.fraud_reason, row.restated) for row in journal.collect()}
    want, known = {}, {}
    for day in range(3):
        now = verdicts([p for arrived, p in payments if arrived <= day])
        for tx, reason in now.items():
            if tx not in known or known[tx] != reason:
                want[((DAY + timedelta(days=day)).date(), tx)] = (known.get(tx), reason, tx in known)
        known = now
    assert got == want and any(restated for *_, restated in got.values())

    again = nightly.incremental_screening(spark, f"{folder}/early", f"{folder}/out")
    assert again.count() == len(want)
    assert len(os.listdir(f"{folder}/out/verdicts")) == 3
