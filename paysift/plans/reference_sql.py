"""The jobs' results stated as DuckDB SQL over the raw tables.

Each constant computes what the job of the same name returns, written
independently of the Spark code: the validation rules as SQL predicates, the
previous payment as a plain per-user LAG, totals as plain aggregates.  Tests
run both over the same tables and compare.  Tables are read as views named
tx_messages, validated_ledger, alert_ledger, disputes and rule_sets.
"""

# Every distinct broker record with its parsed fields and first reject reason.
SCREENED_RECORDS = r"""
rec AS (
    SELECT msg_id, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
    FROM tx_messages GROUP BY msg_id
),
txt AS (SELECT *, try(decode(value)) AS p FROM rec),
js AS (
    SELECT *, CASE WHEN p IS NOT NULL AND json_valid(p) AND regexp_matches(p, '^\s*\{') THEN p::JSON END AS j
    FROM txt
),
typed AS (
    SELECT *,
        json_type(j, '$.user_id') AS k_user, json_type(j, '$.timestamp') AS k_ts,
        json_type(j, '$.merchant_category') AS k_cat, json_type(j, '$.amount') AS k_amt,
        json_type(j, '$.location') AS k_loc,
        json_extract_string(j, '$.amount') AS amount_text,
        json_extract_string(j, '$.timestamp') AS ts_text,
        json_extract_string(j, '$.user_id') AS u,
        json_extract_string(j, '$.merchant_category') AS c,
        json_extract_string(j, '$.location') AS l
    FROM js
),
valued AS (
    SELECT *,
        CASE WHEN k_amt IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amt,
        CASE WHEN k_ts = 'VARCHAR'
              AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                           AS TIMESTAMPTZ) END AS ev
    FROM typed
),
screened AS (
    SELECT msg_id AS tx_id, kafka_ts, value, u, ts_text, ev, c, amt, l, amount_text,
        CASE
            WHEN j IS NULL
              OR (k_amt = 'VARCHAR' AND amount_text NOT IN ('NaN', 'Infinity', '-Infinity'))
              OR k_amt IN ('BOOLEAN', 'ARRAY', 'OBJECT')
              OR k_user IN ('BOOLEAN', 'ARRAY', 'OBJECT')
              OR k_cat IN ('BOOLEAN', 'ARRAY', 'OBJECT')
              OR k_loc IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'malformed_json'
            WHEN k_user IS NULL OR k_user = 'NULL' OR k_cat IS NULL OR k_cat = 'NULL'
              OR k_loc IS NULL OR k_loc = 'NULL' OR k_amt IS NULL OR k_amt = 'NULL' THEN 'missing_field'
            WHEN ev IS NULL THEN 'bad_timestamp'
            WHEN k_amt = 'VARCHAR' OR isnan(amt) OR isinf(amt) OR abs(round(amt, 2)) >= 1e12 THEN 'bad_amount'
            WHEN length(u) > 32 OR length(c) > 128 OR length(l) > 128 THEN 'too_long'
        END AS reject_reason
    FROM valued
)
"""

PARSE_PAYLOADS = f"""
WITH {SCREENED_RECORDS}
SELECT tx_id, u AS user_id, ts_text AS "timestamp", ev AS event_ts, c AS merchant_category,
       amt AS amount, l AS location
FROM screened WHERE reject_reason IS NULL
"""

REJECTED_PAYLOADS = f"""
WITH {SCREENED_RECORDS}
SELECT tx_id, kafka_ts, value, reject_reason FROM screened WHERE reject_reason IS NOT NULL
"""

# Accepted payments with the previous payment of the same user and the verdict.
_CLASSIFIED = f"""
{SCREENED_RECORDS},
pay AS (
    SELECT tx_id, kafka_ts, u AS user_id, ts_text AS "timestamp", ev AS event_ts, c AS merchant_category,
           amt AS amount, l AS location,
           -- Cents, half away from zero, from the number's shortest decimal text.
           CAST(round(CAST(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(14, 2)) AS cents
    FROM screened WHERE reject_reason IS NULL
),
prev AS (
    SELECT *,
        LAG(tx_id) OVER w AS prev_tx_id, LAG(event_ts) OVER w AS prev_event_ts, LAG(location) OVER w AS prev_location,
        ROW_NUMBER() OVER w AS seq, COUNT(*) OVER (PARTITION BY user_id) AS user_rows
    FROM pay WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, tx_id)
),
cls AS (
    SELECT *,
        CASE WHEN prev_tx_id IS NOT NULL AND location <> prev_location
                  AND epoch_us(event_ts) - epoch_us(prev_event_ts) BETWEEN 0 AND 600000000 THEN 'IMPOSSIBLE_TRAVEL'
             WHEN amount > 5000 THEN 'HIGH_VALUE' END AS fraud_reason
    FROM prev
)
"""

CLASSIFY_TRANSACTIONS = f"""
WITH {_CLASSIFIED}
SELECT tx_id, user_id, "timestamp", event_ts, merchant_category, amount, location, fraud_reason,
       fraud_reason IS NOT NULL AS is_fraud
FROM cls
"""

PREVIOUS_EVENT = f"""
WITH {_CLASSIFIED}
SELECT tx_id, user_id, event_ts, location, prev_tx_id, prev_event_ts, prev_location,
       (epoch_us(event_ts) - epoch_us(prev_event_ts)) / 1e6 AS gap_seconds
FROM cls
"""

USER_SEQUENCE = f"""
WITH {_CLASSIFIED}
SELECT tx_id, user_id, event_ts, seq, user_rows FROM cls
"""

HIGH_VALUE = f"""
WITH {_CLASSIFIED}
SELECT tx_id, amount, amount > 5000 AS high_value FROM cls
"""

IMPOSSIBLE_TRAVEL = f"""
WITH {_CLASSIFIED}
SELECT tx_id, coalesce(fraud_reason = 'IMPOSSIBLE_TRAVEL', false) AS impossible_travel FROM cls
"""

FRAUD_ALERTS = f"""
WITH {_CLASSIFIED}
SELECT tx_id, user_id, "timestamp", event_ts, amount, merchant_category, location, fraud_reason
FROM cls WHERE fraud_reason IS NOT NULL
"""

VALIDATED_TRANSACTIONS = f"""
WITH {_CLASSIFIED}
SELECT tx_id, user_id, "timestamp", event_ts, amount, merchant_category, location
FROM cls WHERE fraud_reason IS NULL
"""

SCREENING_COUNTS = f"""
WITH {_CLASSIFIED},
outcomes(outcome, accepted) AS (VALUES ('HIGH_VALUE', true), ('IMPOSSIBLE_TRAVEL', true), ('VALIDATED', true),
    ('malformed_json', false), ('missing_field', false), ('bad_timestamp', false), ('bad_amount', false),
    ('too_long', false)),
rows AS (
    SELECT coalesce(fraud_reason, 'VALIDATED') AS outcome, amount FROM cls
    UNION ALL SELECT reject_reason, NULL FROM screened WHERE reject_reason IS NOT NULL
)
SELECT o.outcome, count(r.outcome) AS "rows",
       CASE WHEN o.accepted THEN coalesce(sum(r.amount), 0) END AS amount
FROM outcomes o LEFT JOIN rows r ON r.outcome = o.outcome
GROUP BY o.outcome, o.accepted
"""

ALERTS_BY_USER = f"""
WITH {_CLASSIFIED}
SELECT user_id, count(*) AS transactions, count(fraud_reason) AS alerts,
       count(*) FILTER (WHERE fraud_reason = 'HIGH_VALUE') AS high_value_alerts,
       count(*) FILTER (WHERE fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       sum(amount) FILTER (WHERE fraud_reason IS NOT NULL) AS fraud_amount,
       min(event_ts) FILTER (WHERE fraud_reason IS NOT NULL) AS first_alert_ts,
       max(event_ts) FILTER (WHERE fraud_reason IS NOT NULL) AS last_alert_ts
FROM cls GROUP BY user_id HAVING count(fraud_reason) > 0
"""

TOP_USERS_BY_VOLUME = f"""
WITH {_CLASSIFIED},
per_user AS (SELECT user_id, count(*) AS transactions, sum(amount) AS amount FROM cls GROUP BY user_id)
SELECT ROW_NUMBER() OVER (ORDER BY transactions DESC, user_id) AS rank, user_id, transactions,
       transactions / (SELECT count(*) FROM cls) AS share, amount
FROM per_user ORDER BY transactions DESC, user_id LIMIT 20
"""

FRAUD_SHARE_BY_LOCATION = f"""
WITH {_CLASSIFIED}
SELECT location, count(*) AS transactions, count(fraud_reason) AS alerts,
       count(*) FILTER (WHERE fraud_reason = 'HIGH_VALUE') AS high_value_alerts,
       count(*) FILTER (WHERE fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       count(fraud_reason) / count(*) AS alert_share
FROM cls GROUP BY location
"""

HOURLY_ALERT_RATE = f"""
WITH {_CLASSIFIED}
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS hour, count(*) AS transactions,
       count(*) FILTER (WHERE fraud_reason = 'HIGH_VALUE') AS high_value_alerts,
       count(*) FILTER (WHERE fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       coalesce(sum(amount) FILTER (WHERE fraud_reason IS NOT NULL), 0) AS fraud_amount
FROM cls GROUP BY 1
"""

USER_ACTIVITY_SUMMARY = f"""
WITH {_CLASSIFIED}
SELECT user_id, count(*) AS transactions, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT location) AS locations, count(DISTINCT merchant_category) AS categories,
       sum(amount) AS total_amount, max(amount) AS max_amount
FROM cls GROUP BY user_id
"""

FRAUD_BY_CATEGORY_LOCATION = f"""
WITH {_CLASSIFIED},
a AS (SELECT * FROM cls WHERE fraud_reason IS NOT NULL)
SELECT 0 AS level, merchant_category, location, count(*) AS alerts, sum(amount) AS fraud_amount
FROM a GROUP BY merchant_category, location
UNION ALL
SELECT 1, merchant_category, NULL, count(*), sum(amount) FROM a GROUP BY merchant_category
UNION ALL
SELECT 2, NULL, NULL, count(*), coalesce(sum(amount), 0) FROM a
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {_CLASSIFIED},
d AS (SELECT epoch_us(kafka_ts) - epoch_us(event_ts) AS delay FROM cls),
b AS (
    SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay <= 60000000 THEN 'on_time'
                WHEN delay <= 900000000 THEN 'delayed' WHEN delay <= 3600000000 THEN 'late'
                ELSE 'very_late' END AS bucket, delay
    FROM d
),
names(bucket) AS (VALUES ('early'), ('on_time'), ('delayed'), ('late'), ('very_late'))
SELECT n.bucket, count(b.delay) AS "rows", count(b.delay) / (SELECT count(*) FROM d) AS share,
       max(b.delay) / 1e6 AS max_delay_seconds
FROM names n LEFT JOIN b USING (bucket) GROUP BY n.bucket
"""

OUT_OF_ORDER_ARRIVALS = f"""
WITH {_CLASSIFIED},
a AS (
    SELECT *, max(event_ts) OVER (PARTITION BY user_id ORDER BY kafka_ts, tx_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM cls
)
SELECT tx_id, user_id, event_ts, kafka_ts, (epoch_us(latest_before) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM a WHERE event_ts < latest_before
"""

TRAVEL_ALERT_EXPLAIN = f"""
WITH {_CLASSIFIED}
SELECT c.tx_id, c.user_id, c.event_ts, c.location, c.amount, c.prev_tx_id, c.prev_event_ts, c.prev_location,
       p.fraud_reason AS prev_fraud_reason, (epoch_us(c.event_ts) - epoch_us(c.prev_event_ts)) / 1e6 AS gap_seconds
FROM cls c LEFT JOIN cls p ON p.tx_id = c.prev_tx_id
WHERE c.fraud_reason = 'IMPOSSIBLE_TRAVEL'
"""

TRAVEL_ROUTE_COUNTS = f"""
WITH {_CLASSIFIED}
SELECT prev_location AS from_location, location AS to_location, count(*) AS alerts,
       count(DISTINCT user_id) AS users, sum(amount) AS amount
FROM cls WHERE fraud_reason = 'IMPOSSIBLE_TRAVEL' GROUP BY 1, 2
"""

MISSED_FRAUD = f"""
WITH {_CLASSIFIED}
SELECT d.dispute_id, d.msg_id, c.user_id, c.event_ts, c.amount, c.merchant_category, c.location,
       d.disputed_amount, d.opened_at
FROM disputes d JOIN cls c ON c.tx_id = d.msg_id
WHERE d.outcome = 'fraud_confirmed' AND c.fraud_reason IS NULL
"""

DISPUTE_EXPOSURE_BY_CATEGORY = f"""
WITH {_CLASSIFIED}
SELECT c.merchant_category, count(*) AS disputes,
       CAST(sum(d.disputed_amount) AS DECIMAL(38,2)) AS disputed_amount,
       count(*) FILTER (WHERE d.outcome = 'fraud_confirmed') AS confirmed,
       CAST(coalesce(sum(d.disputed_amount) FILTER (WHERE d.outcome = 'fraud_confirmed'), 0) AS DECIMAL(38,2)) AS confirmed_amount,
       count(*) FILTER (WHERE d.outcome = 'fraud_confirmed' AND c.fraud_reason IS NOT NULL) AS flagged_confirmed
FROM disputes d JOIN cls c ON c.tx_id = d.msg_id
GROUP BY c.merchant_category
"""

DISPUTE_RULE_QUALITY = f"""
WITH {_CLASSIFIED},
v AS (
    SELECT tx_id, coalesce(fraud_reason, 'VALIDATED') AS verdict FROM cls
    UNION ALL SELECT tx_id, 'REJECTED' FROM screened WHERE reject_reason IS NOT NULL
),
j AS (
    SELECT coalesce(v.verdict, 'UNKNOWN') AS verdict, d.outcome, d.disputed_amount
    FROM disputes d LEFT JOIN v ON v.tx_id = d.msg_id WHERE d.msg_id IS NOT NULL
)
SELECT verdict, count(*) AS disputes,
       count(*) FILTER (WHERE outcome = 'fraud_confirmed') AS confirmed,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'withdrawn') AS withdrawn,
       count(*) FILTER (WHERE outcome IS NULL) AS "open",
       CASE WHEN count(*) FILTER (WHERE outcome IN ('fraud_confirmed', 'rejected')) > 0
            THEN count(*) FILTER (WHERE outcome = 'fraud_confirmed')
                 / count(*) FILTER (WHERE outcome IN ('fraud_confirmed', 'rejected')) END AS "precision",
       CAST(coalesce(sum(disputed_amount) FILTER (WHERE outcome = 'fraud_confirmed'), 0) AS DECIMAL(38,2)) AS confirmed_amount
FROM j GROUP BY verdict
"""

RULE_BACKTEST = f"""
WITH {_CLASSIFIED},
per_set AS (
    SELECT r.rule_set_id, r.name,
        CASE WHEN c.prev_tx_id IS NOT NULL AND c.location <> c.prev_location
                  AND epoch_us(c.event_ts) - epoch_us(c.prev_event_ts) BETWEEN 0 AND r.travel_window_seconds * 1000000
             THEN 'IMPOSSIBLE_TRAVEL'
             WHEN c.amount > r.high_value_threshold THEN 'HIGH_VALUE' END AS reason, c.amount
    FROM cls c, rule_sets r
)
SELECT rule_set_id, name, count(*) AS transactions,
       count(*) FILTER (WHERE reason = 'HIGH_VALUE') AS high_value_alerts,
       count(*) FILTER (WHERE reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       count(*) FILTER (WHERE reason IS NULL) AS validated,
       coalesce(sum(amount) FILTER (WHERE reason IS NOT NULL), 0) AS fraud_amount,
       count(reason) / count(*) AS alert_share
FROM per_set GROUP BY rule_set_id, name
"""

HIGH_VALUE_THRESHOLD_FOR_SHARE = f"""
WITH {_CLASSIFIED},
n AS (SELECT count(*) AS total FROM cls),
d AS (SELECT amount, count(*) AS c FROM cls GROUP BY amount),
s AS (
    SELECT amount, coalesce(sum(c) OVER (ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS above
    FROM d
)
SELECT amount AS threshold, above, above / (SELECT total FROM n) AS share, (SELECT total FROM n) AS "rows"
FROM s WHERE above <= 0.04 * (SELECT total FROM n) ORDER BY amount LIMIT 1
"""

REPEATED_PAYLOADS = """
WITH rec AS (SELECT msg_id, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value FROM tx_messages GROUP BY msg_id)
SELECT value, count(*) AS copies, arg_min(msg_id, (kafka_ts, msg_id)) AS first_msg_id,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM rec WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

VALIDATED_TOTAL = """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS validated_amount FROM validated_ledger
"""

FRAUD_TOTAL = """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS fraud_amount FROM alert_ledger
"""

FRAUD_BY_CATEGORY = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count(*) DESC, merchant_category) AS BIGINT) AS rank,
       merchant_category, count(*) AS fraud_attempts
FROM alert_ledger GROUP BY merchant_category
"""

CATEGORY_CSV = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count(*) DESC, merchant_category) AS BIGINT) AS line,
       merchant_category, count(*) AS fraud_attempts
FROM alert_ledger GROUP BY merchant_category
"""

LEDGER_COUNTS = """
SELECT 'validated_transactions' AS ledger, count(*) AS "rows", count(DISTINCT user_id) AS users,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at FROM validated_ledger
UNION ALL
SELECT 'fraud_alerts', count(*), count(DISTINCT user_id), min(created_at), max(created_at) FROM alert_ledger
"""

DAILY_RECONCILIATION = """
WITH b AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, amount, 1 AS v, 0 AS a FROM validated_ledger
    UNION ALL
    SELECT CAST(timezone('UTC', "timestamp") AS DATE), amount, 0, 1 FROM alert_ledger
)
SELECT day, sum(v) AS validated_rows, sum(a) AS alert_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE v = 1), 0) AS DECIMAL(38,2)) AS validated_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE a = 1), 0) AS DECIMAL(38,2)) AS fraud_amount,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_ingress_amount
FROM b GROUP BY day
"""

LEDGER_DUPLICATES = """
WITH b AS (
    SELECT 'validated_transactions' AS ledger, id, user_id, "timestamp", amount, merchant_category, location,
           CAST(NULL AS VARCHAR) AS fraud_reason FROM validated_ledger
    UNION ALL
    SELECT 'fraud_alerts', id, user_id, "timestamp", amount, merchant_category, location, fraud_reason FROM alert_ledger
)
SELECT ledger, min(id) AS first_id, user_id, "timestamp", amount, merchant_category, location, fraud_reason,
       count(*) AS copies, CAST(amount * (count(*) - 1) AS DECIMAL(38,2)) AS extra_amount
FROM b GROUP BY ledger, user_id, "timestamp", amount, merchant_category, location, fraud_reason
HAVING count(*) >= 2
"""

LEDGER_REVERIFY = """
WITH b AS (
    SELECT 'validated_transactions' AS ledger, 1 AS ledger_order, id, user_id, "timestamp", amount, location,
           CAST(NULL AS VARCHAR) AS stored_reason FROM validated_ledger
    UNION ALL
    SELECT 'fraud_alerts', 0, id, user_id, "timestamp", amount, location, fraud_reason FROM alert_ledger
),
p AS (
    SELECT *, LAG(id) OVER w AS prev_id, LAG("timestamp") OVER w AS prev_ts, LAG(location) OVER w AS prev_location
    FROM b WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", ledger_order, id)
),
d AS (
    SELECT *, CASE WHEN prev_id IS NOT NULL AND location <> prev_location
                        AND epoch_us("timestamp") - epoch_us(prev_ts) BETWEEN 0 AND 600000000 THEN 'IMPOSSIBLE_TRAVEL'
                   WHEN amount > 5000 THEN 'HIGH_VALUE' END AS derived_reason
    FROM p
)
SELECT ledger, id, user_id, "timestamp", stored_reason, derived_reason
FROM d WHERE stored_reason IS DISTINCT FROM derived_reason
"""

VALIDATED_INCREMENTAL_EXTRACT = """
SELECT id, user_id, "timestamp", amount, merchant_category, location FROM validated_ledger
"""

VALIDATED_SNAPSHOT = """
SELECT user_id, "timestamp", amount, merchant_category, location FROM validated_ledger
"""

DISPUTE_REPEAT_CASES = """
SELECT msg_id, count(*) AS cases, arg_min(dispute_id, (opened_at, dispute_id)) AS first_dispute_id,
       max(opened_at) AS last_opened_at, count(*) FILTER (WHERE outcome IS NULL) AS open_cases,
       count(DISTINCT outcome) AS outcomes
FROM disputes WHERE msg_id IS NOT NULL GROUP BY msg_id HAVING count(*) >= 2
"""

# Accepted payments as the screening stream sees them: micro-batch = 5-minute arrival slot,
# watermark = latest event time of earlier slots - 15 minutes, predecessor = previous
# non-late payment of the user in (slot, event_ts, tx_id) order.
_STREAMED = f"""
{_CLASSIFIED},
slots AS (SELECT *, CAST(floor(epoch_us(kafka_ts) / 300000000) AS BIGINT) AS slot FROM pay),
slot_max AS (SELECT slot, max(event_ts) AS m FROM slots GROUP BY slot),
marks AS (
    SELECT slot, max(m) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM slot_max
),
lat AS (
    SELECT s.*, m.latest_before - INTERVAL 15 MINUTE AS watermark,
           coalesce(s.event_ts < m.latest_before - INTERVAL 15 MINUTE, false) AS late
    FROM slots s JOIN marks m USING (slot)
),
kept AS (
    SELECT *, LAG(tx_id) OVER w AS p_tx, LAG(event_ts) OVER w AS p_ts, LAG(location) OVER w AS p_loc
    FROM lat WHERE NOT late WINDOW w AS (PARTITION BY user_id ORDER BY slot, event_ts, tx_id)
),
scls AS (
    SELECT *, CASE WHEN p_tx IS NOT NULL AND location <> p_loc
                        AND epoch_us(event_ts) - epoch_us(p_ts) BETWEEN 0 AND 600000000 THEN 'IMPOSSIBLE_TRAVEL'
                   WHEN amount > 5000 THEN 'HIGH_VALUE' END AS s_reason
    FROM kept
)
"""

STREAM_LATE_DROPS = f"""
WITH {_STREAMED}
SELECT tx_id, user_id, event_ts, kafka_ts, watermark, (epoch_us(watermark) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM lat WHERE late
"""

STREAM_FINAL_STATE = f"""
WITH {_STREAMED},
last AS (SELECT user_id, arg_max(tx_id, (slot, event_ts, tx_id)) AS last_tx_id FROM kept GROUP BY user_id),
held AS (
    SELECT l.user_id, k.event_ts AS last_event_ts, k.location AS last_location, l.last_tx_id
    FROM last l JOIN kept k ON k.tx_id = l.last_tx_id
)
SELECT * FROM held
WHERE (SELECT max(event_ts) FROM pay) - INTERVAL 15 MINUTE <= last_event_ts + INTERVAL 20 MINUTE
"""

STREAM_FRAUD_BY_CATEGORY = f"""
WITH {_STREAMED}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count(*) DESC, merchant_category) AS BIGINT) AS rank,
       merchant_category, count(*) AS fraud_attempts
FROM scls WHERE s_reason IS NOT NULL GROUP BY merchant_category
"""

STREAM_ALERT_RATE = f"""
WITH {_STREAMED}
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE AS window_end,
       s_reason AS fraud_reason, count(*) AS alerts, sum(amount) AS fraud_amount
FROM scls WHERE s_reason IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_BATCH_DIVERGENCE = f"""
WITH {_STREAMED}
SELECT l.tx_id, l.user_id, l.event_ts, l.kafka_ts, c.fraud_reason AS batch_reason, s.s_reason AS stream_reason,
       l.late AS dropped
FROM lat l JOIN cls c USING (tx_id) LEFT JOIN scls s USING (tx_id)
WHERE l.late OR c.fraud_reason IS DISTINCT FROM s.s_reason
"""

WATERMARK_WHAT_IF = f"""
WITH {_STREAMED},
behind AS (SELECT s.user_id, epoch_us(m.latest_before) - epoch_us(s.event_ts) AS b FROM slots s JOIN marks m USING (slot))
SELECT r.rule_set_id, r.watermark_minutes,
       count(*) FILTER (WHERE b > CAST(r.watermark_minutes AS BIGINT) * 60000000) AS late_rows,
       count(DISTINCT user_id) FILTER (WHERE b > CAST(r.watermark_minutes AS BIGINT) * 60000000) AS late_users,
       count(*) FILTER (WHERE b > CAST(r.watermark_minutes AS BIGINT) * 60000000) / count(*) AS late_share
FROM behind JOIN rule_sets r ON true GROUP BY r.rule_set_id, r.watermark_minutes
"""

STREAM_SCREENING = f"""
WITH {_STREAMED}
SELECT tx_id AS id, CASE WHEN s_reason IS NULL THEN 'validated_transactions' ELSE 'fraud_alerts' END AS ledger,
       user_id, event_ts AS "timestamp", cents AS amount, merchant_category, location, s_reason AS fraud_reason
FROM scls
"""

STREAM_RUNNING_TOTALS = f"""
WITH {_STREAMED}
SELECT count(*) FILTER (WHERE s_reason IS NULL) AS validated_rows,
       count(*) FILTER (WHERE s_reason IS NOT NULL) AS alert_rows,
       CAST(coalesce(sum(cents) FILTER (WHERE s_reason IS NULL), 0) AS DECIMAL(38,2)) AS validated_amount,
       CAST(coalesce(sum(cents) FILTER (WHERE s_reason IS NOT NULL), 0) AS DECIMAL(38,2)) AS fraud_amount,
       CAST(coalesce(sum(cents), 0) AS DECIMAL(38,2)) AS total_ingress_amount
FROM scls
"""

STREAM_BATCH_COUNTS = f"""
WITH {_STREAMED},
recs AS (SELECT tx_id, CAST(floor(epoch_us(kafka_ts) / 300000000) AS BIGINT) AS slot, reject_reason FROM screened),
per_rec AS (SELECT slot, count(*) AS records, count(reject_reason) AS rejected FROM recs GROUP BY slot),
per_late AS (SELECT slot, count(*) FILTER (WHERE late) AS late FROM lat GROUP BY slot),
per_cls AS (
    SELECT slot, count(*) FILTER (WHERE s_reason IS NOT NULL) AS alerts,
           count(*) FILTER (WHERE s_reason IS NULL) AS validated
    FROM scls GROUP BY slot
)
SELECT to_timestamp(r.slot * 300) AS slot_start, r.records, r.rejected,
       coalesce(l.late, 0) AS late, coalesce(c.alerts, 0) AS alerts, coalesce(c.validated, 0) AS validated,
       (SELECT max(m) FROM slot_max WHERE slot_max.slot < r.slot) - INTERVAL 15 MINUTE AS watermark
FROM per_rec r LEFT JOIN per_late l USING (slot) LEFT JOIN per_cls c USING (slot)
"""

BATCH_SCREENING = f"""
WITH {_CLASSIFIED}
SELECT tx_id AS id, CASE WHEN fraud_reason IS NULL THEN 'validated_transactions' ELSE 'fraud_alerts' END AS ledger,
       user_id, event_ts AS "timestamp", cents AS amount, merchant_category, location, fraud_reason
FROM cls
"""

# Job name -> reference SQL.
BY_JOB = {
    "parse_payloads": PARSE_PAYLOADS,
    "rejected_payloads": REJECTED_PAYLOADS,
    "classify_transactions": CLASSIFY_TRANSACTIONS,
    "previous_event": PREVIOUS_EVENT,
    "user_sequence": USER_SEQUENCE,
    "high_value": HIGH_VALUE,
    "impossible_travel": IMPOSSIBLE_TRAVEL,
    "fraud_alerts": FRAUD_ALERTS,
    "validated_transactions": VALIDATED_TRANSACTIONS,
    "screening_counts": SCREENING_COUNTS,
    "alerts_by_user": ALERTS_BY_USER,
    "top_users_by_volume": TOP_USERS_BY_VOLUME,
    "fraud_share_by_location": FRAUD_SHARE_BY_LOCATION,
    "hourly_alert_rate": HOURLY_ALERT_RATE,
    "user_activity_summary": USER_ACTIVITY_SUMMARY,
    "fraud_by_category_location": FRAUD_BY_CATEGORY_LOCATION,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "out_of_order_arrivals": OUT_OF_ORDER_ARRIVALS,
    "travel_alert_explain": TRAVEL_ALERT_EXPLAIN,
    "travel_route_counts": TRAVEL_ROUTE_COUNTS,
    "missed_fraud": MISSED_FRAUD,
    "dispute_exposure_by_category": DISPUTE_EXPOSURE_BY_CATEGORY,
    "dispute_rule_quality": DISPUTE_RULE_QUALITY,
    "rule_backtest": RULE_BACKTEST,
    "high_value_threshold_for_share": HIGH_VALUE_THRESHOLD_FOR_SHARE,
    "repeated_payloads": REPEATED_PAYLOADS,
    "validated_total": VALIDATED_TOTAL,
    "fraud_total": FRAUD_TOTAL,
    "fraud_by_category": FRAUD_BY_CATEGORY,
    "category_csv": CATEGORY_CSV,
    "ledger_counts": LEDGER_COUNTS,
    "daily_reconciliation": DAILY_RECONCILIATION,
    "ledger_duplicates": LEDGER_DUPLICATES,
    "ledger_reverify": LEDGER_REVERIFY,
    "validated_incremental_extract": VALIDATED_INCREMENTAL_EXTRACT,
    "validated_snapshot": VALIDATED_SNAPSHOT,
    "dispute_repeat_cases": DISPUTE_REPEAT_CASES,
    "stream_late_drops": STREAM_LATE_DROPS,
    "stream_final_state": STREAM_FINAL_STATE,
    "stream_fraud_by_category": STREAM_FRAUD_BY_CATEGORY,
    "stream_alert_rate": STREAM_ALERT_RATE,
    "stream_batch_divergence": STREAM_BATCH_DIVERGENCE,
    "watermark_what_if": WATERMARK_WHAT_IF,
    "stream_screening": STREAM_SCREENING,
    "stream_running_totals": STREAM_RUNNING_TOTALS,
    "batch_screening": BATCH_SCREENING,
    "stream_batch_counts": STREAM_BATCH_COUNTS,
}
