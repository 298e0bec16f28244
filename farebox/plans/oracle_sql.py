"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names. The statements are written from the table semantics, not
from the Spark code, and tests compare the Spark jobs with them.
"""

from __future__ import annotations

from farebox.plans.event_backtest import EVENT_AFFINITY_BACKTEST_SQL
from farebox.plans.recommendations import DESTINATION_RECOMMENDATIONS_SQL

_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None')"


def _nt(col: str) -> str:
    return f"CASE WHEN trim(rp.{col}) IN {_TOKENS} THEN NULL ELSE rp.{col} END AS {col}"


_IDS = ["customer_id", "out_origin_id", "out_dest_id", "ret_origin_id", "ret_dest_id", "out_carrier_id", "ret_carrier_id"]
_TEXT = ["customer_id", "purchase_date", "purchase_time"] + _IDS[1:]
_LONG_ID = " OR ".join(f"coalesce(length(rp.{c}) > 64, false)" for c in _IDS)
_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
_NUM = "CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim({c}) AS DOUBLE) END"

# Raw records with the null-token rule, cents, the quarantine flags and the parsed day.
RAW_RECORDS_CTE = f"""
raw_clean AS (
  SELECT rp.order_id, {", ".join(_nt(c) for c in _TEXT)},
    CASE WHEN isnan(rp.amount) THEN NULL ELSE rp.amount END AS amount,
    rp.tickets, rp.loaded_at,
    CASE WHEN isnan(rp.amount) OR isinf(rp.amount) THEN NULL
         ELSE round(TRY_CAST(rp.amount::VARCHAR AS DECIMAL(38, 6)), 2) END AS amount_cents,
    coalesce(isinf(rp.amount), false)
      OR coalesce(abs(round(TRY_CAST(rp.amount::VARCHAR AS DECIMAL(38, 6)), 2)) >= 100000000, false) AS bad_amount,
    ({_LONG_ID}) AS bad_id,
    coalesce(length(rp.purchase_time) > 20, false) AS bad_time
  FROM raw_purchases rp
),
kept AS (
  SELECT *, {_DAY.format(c="purchase_date")} AS purchase_day
  FROM raw_clean WHERE NOT (bad_amount OR bad_id OR bad_time)
)"""

# The purchase export with empty text as null, numbers, dates and both timestamp readings.
TRAVEL_CTE = f"""
tp AS (
  SELECT purchase_id, nullif(customer_id, '') AS customer_id, nullif(email, '') AS email,
    nullif(purchase_date, '') AS purchase_date, nullif(purchase_time, '') AS purchase_time,
    {_NUM.format(c="amount")} AS amount, {_NUM.format(c="tickets")} AS tickets,
    nullif(gender, '') AS gender, nullif(tier_name, '') AS tier_name, nullif(signup_date, '') AS signup_date,
    nullif(out_origin_city, '') AS out_origin_city, nullif(out_dest_city, '') AS out_dest_city,
    nullif(out_origin_state, '') AS out_origin_state, nullif(out_dest_state, '') AS out_dest_state,
    nullif(out_origin_region, '') AS out_origin_region, nullif(out_dest_region, '') AS out_dest_region,
    nullif(ret_origin_state, '') AS ret_origin_state, nullif(ret_dest_state, '') AS ret_dest_state,
    {_DAY.format(c="nullif(purchase_date, '')")} AS purchase_day,
    {_DAY.format(c="nullif(signup_date, '')")} AS signup_day,
    trim(nullif(purchase_time, '')) AS tt
  FROM travel_export
),
tx AS (
  SELECT *,
    CASE WHEN purchase_day IS NOT NULL AND regexp_full_match(tt, '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') THEN
      try_strptime(strftime(purchase_day, '%Y-%m-%d') || ' ' || tt || CASE WHEN length(tt) = 5 THEN ':00' ELSE '' END,
                   '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM tp
),
travel AS (
  SELECT *, CASE WHEN purchase_day IS NOT NULL AND (tt IS NULL OR tt = '') THEN purchase_day::TIMESTAMP
                 ELSE purchase_ts END AS purchase_ts_midnight
  FROM tx
)"""

_FLOOR_DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::BIGINT"

MONTHLY_ROUTE_DEMAND_SQL = f"""WITH {RAW_RECORDS_CTE}
SELECT strftime(k.purchase_day, '%Y-%m') AS month, po.city AS origin_city, po.state AS origin_state,
  pd.city AS dest_city, pd.state AS dest_state, count(*) AS purchases, sum(k.tickets)::BIGINT AS tickets,
  sum(k.amount_cents)::DECIMAL(20, 2) AS revenue
FROM kept k LEFT JOIN dim_place po ON po.place_id = k.out_origin_id LEFT JOIN dim_place pd ON pd.place_id = k.out_dest_id
WHERE k.purchase_day IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

CARRIER_MONTHLY_SHARE_SQL = f"""WITH {RAW_RECORDS_CTE},
per AS (
  SELECT strftime(purchase_day, '%Y-%m') AS month, out_carrier_id, count(*) AS purchases
  FROM kept WHERE purchase_day IS NOT NULL GROUP BY 1, 2
)
SELECT p.month, p.out_carrier_id, c.name AS carrier_name, p.purchases,
  p.purchases / sum(p.purchases) OVER (PARTITION BY p.month) AS share
FROM per p LEFT JOIN dim_carrier c ON c.carrier_id = p.out_carrier_id"""

REGION_FLOWS_SQL = f"""WITH {RAW_RECORDS_CTE}
SELECT po.region AS origin_region, pd.region AS dest_region, count(*) AS purchases, sum(k.tickets)::BIGINT AS tickets,
  sum(k.amount_cents)::DECIMAL(20, 2) AS revenue
FROM kept k LEFT JOIN dim_place po ON po.place_id = k.out_origin_id LEFT JOIN dim_place pd ON pd.place_id = k.out_dest_id
GROUP BY 1, 2"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {RAW_RECORDS_CTE},
d AS (SELECT customer_id, purchase_day, strftime(purchase_day, '%Y-%m') AS month FROM kept
      WHERE purchase_day IS NOT NULL AND customer_id IS NOT NULL),
act AS (SELECT month, count(DISTINCT customer_id) AS active_customers FROM d GROUP BY 1),
fst AS (SELECT strftime(min(purchase_day), '%Y-%m') AS month FROM d GROUP BY customer_id),
nw AS (SELECT month, count(*) AS new_customers FROM fst GROUP BY 1)
SELECT a.month, a.active_customers, coalesce(n.new_customers, 0)::BIGINT AS new_customers
FROM act a LEFT JOIN nw n ON n.month = a.month"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {RAW_RECORDS_CTE}
SELECT customer_id, min(purchase_day) AS first_date, max(purchase_day) AS last_date, count(*) AS purchases,
  sum(amount_cents)::DECIMAL(20, 2) AS total_amount, sum(tickets)::BIGINT AS total_tickets,
  count(DISTINCT CASE WHEN out_origin_id IS NOT NULL AND out_dest_id IS NOT NULL
                      THEN [out_origin_id, out_dest_id] END) AS routes,
  count(ret_origin_id) AS round_trips
FROM kept WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LATE_ARRIVALS_SQL = f"""WITH r AS (
  SELECT {_DAY.format(c="purchase_date")} AS day, loaded_at FROM raw_purchases
), l AS (
  SELECT day, {_FLOOR_DAYS.format(a="(day + 1)::TIMESTAMP", b="loaded_at")} AS lateness FROM r WHERE day IS NOT NULL
)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS records, sum(CASE WHEN lateness >= 7 THEN 1 ELSE 0 END)::BIGINT AS late_records,
  max(lateness) AS max_lateness_days
FROM l GROUP BY 1"""

STATE_REVENUE_BY_MONTH_SQL = f"""WITH {TRAVEL_CTE}
SELECT strftime(purchase_day, '%Y-%m') AS month, out_dest_state, count(*) AS purchases, sum(amount) AS revenue
FROM travel WHERE purchase_day IS NOT NULL GROUP BY 1, 2"""

TOP_DESTINATIONS_BY_STATE_SQL = f"""WITH {TRAVEL_CTE},
c AS (SELECT out_origin_state, out_dest_city, count(*) AS purchases FROM travel
      WHERE out_origin_state IS NOT NULL AND out_dest_city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY out_origin_state ORDER BY purchases DESC, out_dest_city) AS rank FROM c)
SELECT out_origin_state, rank::INTEGER AS rank, out_dest_city, purchases FROM r WHERE rank <= 10"""

COUNT_DISTINCT_CUSTOMERS_SQL = f"""WITH {TRAVEL_CTE}
SELECT count(DISTINCT email) AS emails, count(DISTINCT customer_id) AS customer_ids FROM travel"""

# Customer rows in time order with next/previous timestamps and earlier-amount sums.
_CUSTOMER_SEQ = """
cs AS (SELECT * FROM travel WHERE email IS NOT NULL AND purchase_ts IS NOT NULL),
seq AS (
  SELECT *, purchase_ts AS ts,
    lead(purchase_ts) OVER w AS next_ts, lag(purchase_ts) OVER w AS prev_ts,
    (row_number() OVER w - 1)::INTEGER AS prior_purchases,
    avg(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean_amount
  FROM cs WINDOW w AS (PARTITION BY email ORDER BY purchase_ts, purchase_id)
)"""

_SPELL_COLS = f"""CASE WHEN next_ts IS NULL THEN 9999 ELSE {_FLOOR_DAYS.format(a="ts", b="next_ts")} END AS duration,
  CASE WHEN next_ts IS NULL THEN 0 ELSE 1 END AS observed"""

CUSTOMER_SPELLS_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ}
SELECT purchase_id, email, ts, {_SPELL_COLS} FROM seq"""

DAYS_SINCE_PREVIOUS_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ}
SELECT purchase_id, email, {_FLOOR_DAYS.format(a="prev_ts", b="ts")} AS days_since_prev FROM seq"""

PRIOR_PURCHASES_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ}
SELECT purchase_id, email, prior_purchases FROM seq"""

PRIOR_MEAN_AMOUNT_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ}
SELECT purchase_id, email, prior_mean_amount FROM seq"""

OBSERVED_REPURCHASE_RATE_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ},
sp AS (SELECT tier_name, {_SPELL_COLS} FROM seq)
SELECT tier_name, count(*) AS spells, sum(CASE WHEN observed = 1 AND duration <= 30 THEN 1 ELSE 0 END)::BIGINT AS repurchases,
  sum(CASE WHEN observed = 1 AND duration <= 30 THEN 1 ELSE 0 END) / count(*) AS rate
FROM sp GROUP BY tier_name"""

CALENDAR_FEATURES_SQL = f"""WITH {TRAVEL_CTE}
SELECT purchase_id, year(purchase_ts)::INTEGER AS year, month(purchase_ts)::INTEGER AS month,
  day(purchase_ts)::INTEGER AS day, (isodow(purchase_ts) - 1)::INTEGER AS weekday,
  CASE WHEN isodow(purchase_ts) >= 6 THEN 1 ELSE 0 END AS weekend, week(purchase_ts)::INTEGER AS iso_week
FROM travel WHERE purchase_ts IS NOT NULL"""

READ_TRAVEL_EXPORT_SQL = f"""WITH {TRAVEL_CTE}
SELECT purchase_id, email, amount, tickets, purchase_day AS purchase_date, signup_day AS signup_date,
  purchase_ts, purchase_ts_midnight, gender, tier_name
FROM travel"""

# Route-model rows (missing time = midnight) with route spells and route-order features.
_ROUTE_ROWS = """
rr AS (SELECT *, purchase_ts_midnight AS ts FROM travel WHERE email IS NOT NULL AND purchase_ts_midnight IS NOT NULL),
rs AS (
  SELECT *, CASE WHEN out_origin_city IS NULL OR out_dest_city IS NULL THEN NULL
                 ELSE lead(ts) OVER (PARTITION BY email, out_origin_city, out_dest_city ORDER BY ts, purchase_id) END AS next_ts
  FROM rr
),
ro AS (
  SELECT *, lag(ts) OVER w AS prev_ts, (row_number() OVER w - 1)::INTEGER AS prior_purchases,
    lag(amount) OVER w AS prev_amount,
    coalesce(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_sum
  FROM rs WINDOW w AS (PARTITION BY email ORDER BY out_origin_city ASC NULLS LAST, out_dest_city ASC NULLS LAST, ts, purchase_id)
),
rf AS (
  SELECT *,
    CASE WHEN prior_purchases > 0 AND prev_amount IS NOT NULL THEN prior_sum / prior_purchases END AS prior_sum_ratio,
    coalesce(count(out_origin_city) OVER (PARTITION BY out_origin_city) / (SELECT count(*) FROM rr), 0) AS origin_freq,
    coalesce(count(out_dest_city) OVER (PARTITION BY out_dest_city) / (SELECT count(*) FROM rr), 0) AS dest_freq,
    CASE WHEN out_origin_city IS NULL THEN 0 ELSE coalesce(avg(amount) OVER (PARTITION BY out_origin_city), 0) END AS origin_mean,
    CASE WHEN out_dest_city IS NULL THEN 0 ELSE coalesce(avg(amount) OVER (PARTITION BY out_dest_city), 0) END AS dest_mean
  FROM ro
)"""

ROUTE_SPELLS_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS}
SELECT purchase_id, email, out_origin_city AS origin, out_dest_city AS destination, {_SPELL_COLS} FROM rf"""

ROUTE_REPURCHASE_RATE_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS},
sp AS (SELECT out_origin_city, out_dest_city, {_SPELL_COLS} FROM rf
       WHERE out_origin_city IS NOT NULL AND out_dest_city IS NOT NULL)
SELECT out_origin_city AS origin, out_dest_city AS destination, count(*) AS spells,
  sum(CASE WHEN observed = 1 AND duration <= 30 THEN 1 ELSE 0 END)::BIGINT AS repurchases,
  sum(CASE WHEN observed = 1 AND duration <= 30 THEN 1 ELSE 0 END) / count(*) AS rate
FROM sp GROUP BY out_origin_city, out_dest_city"""

PRIOR_SUM_RATIO_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS}
SELECT purchase_id, email, prior_sum_ratio FROM rf"""

ROUTE_ORDER_FEATURES_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS}
SELECT purchase_id, email, {_FLOOR_DAYS.format(a="prev_ts", b="ts")} AS days_since_prev, prior_purchases FROM rf"""

CITY_FREQUENCY_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS}
SELECT purchase_id, origin_freq, dest_freq FROM rf"""

CITY_MEAN_AMOUNT_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS}
SELECT purchase_id, origin_mean, dest_mean FROM rf"""

CAP_RARE_LEVELS_SQL = f"""WITH {TRAVEL_CTE},
rr AS (SELECT *, coalesce(gender, 'nan') AS g, coalesce(tier_name, 'nan') AS t FROM travel
       WHERE email IS NOT NULL AND purchase_ts_midnight IS NOT NULL),
gt AS (SELECT g FROM (SELECT g, count(*) AS n FROM rr GROUP BY g) ORDER BY n DESC, g LIMIT 10),
tt2 AS (SELECT t FROM (SELECT t, count(*) AS n FROM rr GROUP BY t) ORDER BY n DESC, t LIMIT 10)
SELECT purchase_id, CASE WHEN g IN (SELECT g FROM gt) THEN g ELSE 'OTHER' END AS gender_cap,
  CASE WHEN t IN (SELECT t FROM tt2) THEN t ELSE 'OTHER' END AS tier_cap
FROM rr"""

ONE_HOT_LEVELS_SQL = f"""WITH {TRAVEL_CTE},
rows_ AS (SELECT * FROM travel WHERE email IS NOT NULL AND purchase_ts IS NOT NULL),
st AS (
  SELECT purchase_id, 'gender' AS col, gender AS v FROM rows_ UNION ALL
  SELECT purchase_id, 'tier_name', tier_name FROM rows_ UNION ALL
  SELECT purchase_id, 'out_origin_region', out_origin_region FROM rows_ UNION ALL
  SELECT purchase_id, 'out_dest_region', out_dest_region FROM rows_
),
lv AS (SELECT col, v AS level, row_number() OVER (PARTITION BY col ORDER BY v) AS r
       FROM (SELECT DISTINCT col, v FROM st WHERE v IS NOT NULL))
SELECT s.purchase_id, l.col || '_' || l.level AS dummy, CASE WHEN s.v = l.level THEN 1 ELSE 0 END AS value
FROM st s JOIN lv l ON l.col = s.col AND l.r > 1"""

CUSTOMER_MODEL_FRAME_SQL = f"""WITH {TRAVEL_CTE}, {_CUSTOMER_SEQ},
f AS (
  SELECT purchase_id, email, {_SPELL_COLS}, amount, tickets, {_FLOOR_DAYS.format(a="prev_ts", b="ts")} AS days_since_prev,
    prior_purchases, prior_mean_amount, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
    (isodow(ts) - 1)::INTEGER AS weekday, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS weekend,
    week(ts)::INTEGER AS iso_week
  FROM seq
)
SELECT * FROM f WHERE amount IS NOT NULL AND tickets IS NOT NULL AND days_since_prev IS NOT NULL
  AND prior_mean_amount IS NOT NULL"""

ROUTE_MODEL_FRAME_SQL = f"""WITH {TRAVEL_CTE}, {_ROUTE_ROWS},
f AS (
  SELECT purchase_id, email, out_origin_city AS origin, out_dest_city AS destination, {_SPELL_COLS}, amount, tickets,
    {_FLOOR_DAYS.format(a="prev_ts", b="ts")} AS days_since_prev, prior_purchases, prior_sum_ratio,
    year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
    (isodow(ts) - 1)::INTEGER AS weekday, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS weekend,
    week(ts)::INTEGER AS iso_week, origin_freq, dest_freq, origin_mean, dest_mean
  FROM rf
)
SELECT * FROM f WHERE origin IS NOT NULL AND destination IS NOT NULL AND amount IS NOT NULL AND tickets IS NOT NULL
  AND days_since_prev IS NOT NULL AND prior_sum_ratio IS NOT NULL"""

# Distinct (email, state) pairs over the four leg state columns.
_PAIRS = """
people AS (SELECT * FROM travel WHERE email IS NOT NULL),
visits_ AS (
  SELECT email, out_origin_state AS state FROM people UNION ALL SELECT email, out_dest_state FROM people UNION ALL
  SELECT email, ret_origin_state FROM people UNION ALL SELECT email, ret_dest_state FROM people
),
pairs AS (SELECT DISTINCT email, state FROM visits_ WHERE state IS NOT NULL),
shares_ AS (SELECT email, state, 1::BIGINT AS visits, count(*) OVER (PARTITION BY email) AS total_visits,
            1.0 / count(*) OVER (PARTITION BY email) AS share FROM pairs),
wshares AS (SELECT email, state, visits, sum(visits) OVER (PARTITION BY email)::BIGINT AS total_visits,
            visits / sum(visits) OVER (PARTITION BY email) AS share
            FROM (SELECT email, state, count(*) AS visits FROM visits_ WHERE state IS NOT NULL GROUP BY 1, 2)),
events_ AS (SELECT event_name, strptime(event_date, '%d/%m/%Y')::DATE AS event_date, event_city, event_state
            FROM calendar_events)"""

CUSTOMER_STATES_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}
SELECT email, state FROM pairs"""

STATE_VISIT_COUNTS_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}
SELECT email, state, count(*) AS visits FROM visits_ WHERE state IS NOT NULL GROUP BY 1, 2"""

STATE_SHARE_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}
SELECT email, state, visits, total_visits, share FROM shares_"""

LAST_PURCHASE_DATE_SQL = f"""WITH {TRAVEL_CTE}
SELECT email, max(purchase_day) AS last_date FROM travel WHERE email IS NOT NULL GROUP BY email"""

# Per customer profile; "last" values follow (date, trimmed time, id) with nulls first.
_PROFILE = """
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY purchase_day ASC NULLS FIRST, tt ASC NULLS FIRST, purchase_id) AS rn
  FROM travel WHERE email IS NOT NULL
),
prof AS (
  SELECT email, max(purchase_day) AS last_date,
    arg_max(out_origin_state, rn) FILTER (WHERE out_origin_state IS NOT NULL) AS home_state,
    arg_max(amount, rn) FILTER (WHERE amount IS NOT NULL) AS last_amount,
    arg_max(tickets, rn) FILTER (WHERE tickets IS NOT NULL) AS last_tickets,
    count(*) AS purchases, avg(amount) AS mean_amount
  FROM ordered GROUP BY email
)"""

CUSTOMER_EVENT_PROFILE_SQL = f"""WITH {TRAVEL_CTE}, {_PROFILE}
SELECT * FROM prof"""

LAST_KNOWN_VALUES_SQL = f"""WITH {TRAVEL_CTE}, {_PROFILE}
SELECT email, home_state, last_amount, last_tickets FROM prof"""

PURCHASE_SUMMARY_SQL = f"""WITH {TRAVEL_CTE}, {_PROFILE}
SELECT email, purchases, mean_amount FROM prof"""

_CANDIDATES = """
cand AS (
  SELECT s.email, e.event_name, e.event_date, e.event_city, e.event_state, s.visits, s.total_visits, s.share
  FROM events_ e JOIN {shares} s ON s.state = e.event_state
  UNION ALL
  SELECT NULL, e.event_name, e.event_date, e.event_city, e.event_state, 0, 0, 0.0
  FROM events_ e WHERE e.event_state IS NULL OR e.event_state NOT IN (SELECT state FROM {shares})
)"""

EVENT_CANDIDATES_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}, {_CANDIDATES.format(shares="shares_")}
SELECT * FROM cand"""

EVENT_AFFINITY_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}, {_CANDIDATES.format(shares="shares_")}
SELECT email, share AS probability, event_name, event_date, event_city FROM cand"""

EVENT_AFFINITY_VISIT_WEIGHTED_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}, {_CANDIDATES.format(shares="wshares")}
SELECT email, share AS probability, event_name, event_date, event_city FROM cand"""

EVENT_MODEL_FRAME_SQL = f"""WITH {TRAVEL_CTE}, {_PAIRS}, {_PROFILE}
SELECT p.email, e.event_name, e.event_date, e.event_city, e.event_state,
  CASE WHEN EXISTS (SELECT 1 FROM pairs q WHERE q.email = p.email AND q.state = e.event_state) THEN 1 ELSE 0 END AS label,
  (e.event_date - p.last_date)::INTEGER AS days_to_event,
  CASE WHEN p.home_state = e.event_state THEN 1 ELSE 0 END AS lives_in_state,
  p.last_amount, p.last_tickets, p.purchases, p.mean_amount
FROM prof p, events_ e"""

SAMPLE_CUSTOMERS_SQL = f"""WITH {TRAVEL_CTE}
SELECT DISTINCT email FROM travel WHERE email IS NOT NULL"""

# ---------------------------------------------------------------- warehouse

_RAW_NT = f"""
rn AS (SELECT rp.order_id, {", ".join(_nt(c) for c in _TEXT)}, rp.amount, rp.tickets, rp.loaded_at FROM raw_purchases rp)"""

CUSTOMER_KEYS_SQL = f"""WITH {_RAW_NT}
SELECT DISTINCT customer_id FROM rn WHERE customer_id IS NOT NULL"""

PLACE_KEYS_SQL = f"""WITH {_RAW_NT}
SELECT DISTINCT place_id FROM (
  SELECT out_origin_id AS place_id FROM rn UNION ALL SELECT out_dest_id FROM rn UNION ALL
  SELECT ret_origin_id FROM rn UNION ALL SELECT ret_dest_id FROM rn) WHERE place_id IS NOT NULL"""

CARRIER_KEYS_SQL = f"""WITH {_RAW_NT}
SELECT DISTINCT carrier_id FROM (SELECT out_carrier_id AS carrier_id FROM rn UNION ALL SELECT ret_carrier_id FROM rn)
WHERE carrier_id IS NOT NULL"""

DEDUPE_RAW_PURCHASES_SQL = """SELECT order_id, customer_id, purchase_date, purchase_time, out_origin_id, out_dest_id,
  ret_origin_id, ret_dest_id, out_carrier_id, ret_carrier_id, amount, tickets, loaded_at, count(*) AS copies
FROM raw_purchases GROUP BY ALL"""

QUARANTINE_RAW_PURCHASES_SQL = f"""WITH {RAW_RECORDS_CTE}
SELECT order_id, loaded_at, 'amount_range' AS rule FROM raw_clean WHERE bad_amount
UNION ALL SELECT order_id, loaded_at, 'id_length' FROM raw_clean WHERE bad_id
UNION ALL SELECT order_id, loaded_at, 'time_length' FROM raw_clean WHERE bad_time"""

_TIERS = """CASE WHEN n <= 10 THEN 1 WHEN n <= 100 THEN 2 ELSE 3 END"""

CLASSIFY_TIERS_SQL = f"""WITH {RAW_RECORDS_CTE},
c AS (SELECT customer_id, count(*) AS n FROM kept WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, n AS purchases, ({_TIERS})::INTEGER AS tier_id FROM c"""

_TIER_TABLE = "(VALUES (1, 'Novo'), (2, 'Recorrente'), (3, 'VIP')) AS t(tier_id, tier_name)"

TIER_COUNTS_SQL = f"""WITH {RAW_RECORDS_CTE},
c AS (SELECT customer_id, count(*) AS n FROM kept WHERE customer_id IS NOT NULL GROUP BY 1),
k AS (SELECT {_TIERS} AS tier_id, count(*) AS customers FROM c GROUP BY 1)
SELECT t.tier_id::INTEGER AS tier_id, t.tier_name, coalesce(k.customers, 0)::BIGINT AS customers
FROM {_TIER_TABLE} LEFT JOIN k ON k.tier_id = t.tier_id"""

TIER_COUNTS_FROM_ORDERS_SQL = f"""WITH c AS (SELECT o_custkey, count(*) AS n FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1),
k AS (SELECT {_TIERS} AS tier_id, count(*) AS customers FROM c GROUP BY 1)
SELECT t.tier_id::INTEGER AS tier_id, t.tier_name, coalesce(k.customers, 0)::BIGINT AS customers
FROM {_TIER_TABLE} LEFT JOIN k ON k.tier_id = t.tier_id"""

REFRESH_TIERS_SQL = f"""WITH {RAW_RECORDS_CTE},
c AS (SELECT customer_id, count(*) AS n FROM kept WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT d.customer_id, d.name, d.email, d.signup_date, d.birth_date, d.gender, d.phone,
  (CASE WHEN c.n IS NULL THEN d.tier_id WHEN c.n <= 10 THEN 1 WHEN c.n <= 100 THEN 2 ELSE 3 END)::INTEGER AS tier_id
FROM dim_customer d LEFT JOIN c ON c.customer_id = d.customer_id"""

TIER_TRANSITION_COUNTS_SQL = f"""WITH {RAW_RECORDS_CTE},
c AS (SELECT customer_id, count(*) AS n FROM kept WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT d.tier_id AS old_tier_id,
  (CASE WHEN c.n IS NULL THEN d.tier_id WHEN c.n <= 10 THEN 1 WHEN c.n <= 100 THEN 2 ELSE 3 END)::INTEGER AS new_tier_id,
  count(*) AS customers
FROM dim_customer d LEFT JOIN c ON c.customer_id = d.customer_id GROUP BY 1, 2"""

CHECK_PRIMARY_KEYS_SQL = """SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM dim_customer
  GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_place', place_id, count(*) FROM dim_place GROUP BY place_id HAVING place_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_carrier', carrier_id, count(*) FROM dim_carrier GROUP BY carrier_id
  HAVING carrier_id IS NULL OR count(*) > 1
UNION ALL SELECT 'raw_purchases', order_id, count(*) FROM raw_purchases GROUP BY order_id
  HAVING order_id IS NULL OR count(*) > 1"""

_REF = """SELECT 'raw_purchases' AS table_name, order_id AS row_key, '{col}' AS column_name, {col} AS key_value FROM rn
  WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {dim} WHERE {pk} IS NOT NULL)"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {_RAW_NT}
{_REF.format(col="customer_id", pk="customer_id", dim="dim_customer")}
UNION ALL {" UNION ALL ".join(_REF.format(col=c, pk="place_id", dim="dim_place") for c in _IDS[1:5])}
UNION ALL {" UNION ALL ".join(_REF.format(col=c, pk="carrier_id", dim="dim_carrier") for c in _IDS[5:])}
UNION ALL SELECT 'dim_customer', customer_id, 'tier_id', tier_id::VARCHAR FROM dim_customer
  WHERE tier_id IS NOT NULL AND tier_id NOT IN (1, 2, 3)"""

_LIMITS = [
    ("dim_customer", "customer_id", {"name": 150, "email": 150, "gender": 20, "phone": 20}),
    ("dim_place", "place_id", {"name": 200, "city": 150, "state": 2, "region": 20}),
    ("dim_carrier", "carrier_id", {"name": 200}),
]

CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name, length({c})::INTEGER AS length FROM {t} "
    f"WHERE length({c}) > {n}"
    for t, k, lim in _LIMITS
    for c, n in lim.items()
)

MUNICIPALITY_STATES_SQL = """SELECT m.city, m.state_id, coalesce(s.state, 'Desconhecida') AS state
FROM municipalities m LEFT JOIN states s ON s.state_id = m.state_id"""

_REGION_CASE = """CASE
  WHEN s.state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
  WHEN s.state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
  WHEN s.state IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
  WHEN s.state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
  WHEN s.state IN ('PR', 'RS', 'SC') THEN 'Sul'
  ELSE 'Desconhecida' END"""

REGION_OF_STATE_SQL = f"""SELECT m.city, m.state_id, {_REGION_CASE} AS region
FROM municipalities m LEFT JOIN states s ON s.state_id = m.state_id"""

READ_CALENDAR_EVENTS_SQL = """SELECT event_name, strptime(event_date, '%d/%m/%Y')::DATE AS event_date, event_city, event_state
FROM calendar_events"""

APPEND_PURCHASE_BATCH_SQL = f"""WITH {_RAW_NT}
SELECT DISTINCT 'customer' AS dimension, customer_id AS key_id FROM rn
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT DISTINCT 'place', p FROM (
  SELECT out_origin_id AS p FROM rn UNION ALL SELECT out_dest_id FROM rn UNION ALL
  SELECT ret_origin_id FROM rn UNION ALL SELECT ret_dest_id FROM rn)
  WHERE p IS NOT NULL AND p NOT IN (SELECT place_id FROM dim_place)
UNION ALL SELECT DISTINCT 'carrier', c FROM (SELECT out_carrier_id AS c FROM rn UNION ALL SELECT ret_carrier_id FROM rn)
  WHERE c IS NOT NULL AND c NOT IN (SELECT carrier_id FROM dim_carrier)"""

# Latest version per order: latest arrival, greatest amount, then the other fields as a total order.
UPSERT_ORDERS_SQL = """WITH rn AS (
  SELECT order_id,
    CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE customer_id END AS customer_id,
    purchase_date,
    CASE WHEN trim(purchase_time) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE purchase_time END AS purchase_time,
    CASE WHEN trim(out_origin_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE out_origin_id END AS out_origin_id,
    CASE WHEN trim(out_dest_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE out_dest_id END AS out_dest_id,
    CASE WHEN trim(ret_origin_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE ret_origin_id END AS ret_origin_id,
    CASE WHEN trim(ret_dest_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE ret_dest_id END AS ret_dest_id,
    CASE WHEN trim(out_carrier_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE out_carrier_id END AS out_carrier_id,
    CASE WHEN trim(ret_carrier_id) IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None') THEN NULL ELSE ret_carrier_id END AS ret_carrier_id,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, tickets, loaded_at
  FROM raw_purchases
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
    row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
      purchase_date DESC NULLS LAST, purchase_time DESC NULLS LAST, out_origin_id DESC NULLS LAST, out_dest_id DESC NULLS LAST,
      ret_origin_id DESC NULLS LAST, ret_dest_id DESC NULLS LAST, out_carrier_id DESC NULLS LAST,
      ret_carrier_id DESC NULLS LAST, tickets DESC NULLS LAST) AS r
  FROM rn
)
SELECT order_id, customer_id, purchase_date, purchase_time, out_origin_id, out_dest_id, ret_origin_id, ret_dest_id,
  out_carrier_id, ret_carrier_id, amount, tickets, loaded_at, versions
FROM ranked WHERE r = 1"""


# Every close is computed anew from all records that had landed by then.
REVENUE_CLOSE_HISTORY_SQL = f"""WITH {RAW_RECORDS_CTE},
closes AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS close FROM kept
),
standing AS (
  SELECT c.close, date_trunc('month', k.purchase_day) AS month, coalesce(k.amount_cents, 0) AS amount
  FROM closes c JOIN kept k ON k.loaded_at < c.close + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY c.close, k.order_id ORDER BY k.loaded_at DESC, k.amount DESC NULLS LAST, k.purchase_day DESC NULLS LAST) = 1
),
sums AS (SELECT month, close, count(*) AS orders, sum(amount) AS revenue FROM standing WHERE month IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT month, min(close) AS first FROM sums GROUP BY 1),
filled AS (
  SELECT p.month, c.close, coalesce(s.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue
  FROM spans p JOIN closes c ON c.close >= p.first LEFT JOIN sums s ON s.month = p.month AND s.close = c.close
)
SELECT strftime(month, '%Y-%m') AS purchase_month, strftime(close, '%Y-%m') AS close_month, orders,
  revenue::DECIMAL(20, 2) AS revenue,
  (revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY close), 0))::DECIMAL(20, 2) AS change
FROM filled"""

COHORT_RETENTION_SQL = f"""WITH {RAW_RECORDS_CTE},
m AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_day) AS month FROM kept WHERE purchase_day IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
  count(*) AS active_customers, count(*) / cohort_size::DOUBLE AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size"""

TIER_REFRESH_HISTORY_SQL = """WITH d AS (
  SELECT customer_id, snapshot_date, max(tier_id) AS t FROM customer_tier_snapshots GROUP BY ALL
), l AS (
  SELECT *, lag(t) OVER w AS old, row_number() OVER w AS n FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT snapshot_date, customer_id, old AS old_tier_id, t AS new_tier_id FROM l WHERE n > 1 AND old IS DISTINCT FROM t"""

EVENT_DEMAND_LIFT_SQL = """WITH p AS (
  SELECT out_dest_city AS c, out_dest_state AS s, try_strptime(purchase_date, '%Y-%m-%d')::DATE AS day FROM travel_export
  WHERE regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(purchase_date, '%Y-%m-%d') IS NOT NULL
), r AS (SELECT min(day) AS a, max(day) AS b FROM p),
e AS (SELECT *, strptime(event_date, '%d/%m/%Y')::DATE AS ed, row_number() OVER () AS k FROM calendar_events),
j AS (SELECT e.k, count(p.day) AS n, count(p.day) FILTER (p.day BETWEEN e.ed - 29 AND e.ed) AS w
      FROM e LEFT JOIN p ON p.c = e.event_city AND p.s = e.event_state GROUP BY e.k),
o AS (SELECT event_name, ed, event_city, event_state, CASE WHEN ed - 29 >= a AND ed <= b THEN w END AS w, n * 30.0 / (b - a + 1)::DOUBLE AS u
      FROM e JOIN j USING (k), r)
SELECT event_name, ed AS event_date, event_city, event_state, w AS purchases_30d, u AS usual_30d, w / nullif(u, 0) AS lift FROM o"""


def oracle_statements() -> dict[str, str]:
    """Query name -> reference SQL, for the jobs whose result SQL can state exactly."""
    return {
        "customer_spells": CUSTOMER_SPELLS_SQL,
        "days_since_previous": DAYS_SINCE_PREVIOUS_SQL,
        "prior_purchases": PRIOR_PURCHASES_SQL,
        "prior_mean_amount": PRIOR_MEAN_AMOUNT_SQL,
        "observed_repurchase_rate": OBSERVED_REPURCHASE_RATE_SQL,
        "calendar_features": CALENDAR_FEATURES_SQL,
        "read_travel_export": READ_TRAVEL_EXPORT_SQL,
        "route_spells": ROUTE_SPELLS_SQL,
        "route_repurchase_rate": ROUTE_REPURCHASE_RATE_SQL,
        "prior_sum_ratio": PRIOR_SUM_RATIO_SQL,
        "route_order_features": ROUTE_ORDER_FEATURES_SQL,
        "city_frequency": CITY_FREQUENCY_SQL,
        "city_mean_amount": CITY_MEAN_AMOUNT_SQL,
        "cap_rare_levels": CAP_RARE_LEVELS_SQL,
        "one_hot_levels": ONE_HOT_LEVELS_SQL,
        "customer_model_frame": CUSTOMER_MODEL_FRAME_SQL,
        "route_model_frame": ROUTE_MODEL_FRAME_SQL,
        "customer_states": CUSTOMER_STATES_SQL,
        "state_visit_counts": STATE_VISIT_COUNTS_SQL,
        "state_share": STATE_SHARE_SQL,
        "last_purchase_date": LAST_PURCHASE_DATE_SQL,
        "customer_event_profile": CUSTOMER_EVENT_PROFILE_SQL,
        "last_known_values": LAST_KNOWN_VALUES_SQL,
        "purchase_summary": PURCHASE_SUMMARY_SQL,
        "event_candidates": EVENT_CANDIDATES_SQL,
        "event_affinity": EVENT_AFFINITY_SQL,
        "event_affinity_visit_weighted": EVENT_AFFINITY_VISIT_WEIGHTED_SQL,
        "event_model_frame": EVENT_MODEL_FRAME_SQL,
        "sample_customers": SAMPLE_CUSTOMERS_SQL,
        "customer_keys": CUSTOMER_KEYS_SQL,
        "place_keys": PLACE_KEYS_SQL,
        "carrier_keys": CARRIER_KEYS_SQL,
        "dedupe_raw_purchases": DEDUPE_RAW_PURCHASES_SQL,
        "quarantine_raw_purchases": QUARANTINE_RAW_PURCHASES_SQL,
        "classify_tiers": CLASSIFY_TIERS_SQL,
        "tier_counts": TIER_COUNTS_SQL,
        "tier_counts_from_orders": TIER_COUNTS_FROM_ORDERS_SQL,
        "refresh_tiers": REFRESH_TIERS_SQL,
        "tier_transition_counts": TIER_TRANSITION_COUNTS_SQL,
        "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
        "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
        "check_column_limits": CHECK_COLUMN_LIMITS_SQL,
        "municipality_states": MUNICIPALITY_STATES_SQL,
        "region_of_state": REGION_OF_STATE_SQL,
        "read_calendar_events": READ_CALENDAR_EVENTS_SQL,
        "append_purchase_batch": APPEND_PURCHASE_BATCH_SQL,
        "upsert_orders": UPSERT_ORDERS_SQL,
        "tier_refresh_history": TIER_REFRESH_HISTORY_SQL,
        "event_demand_lift": EVENT_DEMAND_LIFT_SQL,
        "event_affinity_backtest": EVENT_AFFINITY_BACKTEST_SQL,
        "destination_recommendations": DESTINATION_RECOMMENDATIONS_SQL,
    }
