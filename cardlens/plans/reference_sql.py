"""Reference SQL (DuckDB dialect) for the deterministic analyses.

Each constant states what one analysis returns, written independently of
the Spark code, over views named after the input tables (``card_txns``,
``fx_rates``, ``customer_homes``, ``city_places``, ``label_feedback``).
The test suite runs both and compares the results.
"""

# US-dollar transactions: rates unpivoted to (date, currency, rate) with
# exact repeats removed; unlisted currencies keep their amount.
USD_TRANSACTIONS_CTE = """
rates AS (SELECT DISTINCT * FROM fx_rates),
rates_no_base AS (SELECT * EXCLUDE (USD) FROM rates),
rates_long AS (
  FROM rates_no_base UNPIVOT INCLUDE NULLS (rate FOR currency IN (COLUMNS(* EXCLUDE (date))))),
known AS (SELECT DISTINCT currency FROM rates_long),
priced AS (
  SELECT t.*, CAST(t.timestamp AS DATE) AS txn_date,
         CASE WHEN t.currency IN (SELECT currency FROM known) THEN 'listed' ELSE 'unlisted' END AS listing,
         r.rate AS cell
  FROM card_txns t LEFT JOIN rates_long r
    ON r.date = CAST(t.timestamp AS DATE) AND r.currency = t.currency),
usd AS (
  SELECT * EXCLUDE (txn_date, listing, cell) REPLACE (
    CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
         WHEN listing = 'unlisted' THEN amount
         WHEN cell IS NULL OR cell = 0 THEN NULL
         ELSE amount / cell END AS amount)
  FROM priced)
"""


def _kernel(key_sql: str, key_names: str, source: str = "card_txns", where: str = "TRUE") -> str:
    return f"""
SELECT {key_names},
       CAST(count(*) FILTER (WHERE NOT is_fraud) AS BIGINT) AS n_legit,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud,
       CAST(count(*) AS BIGINT) AS n_total,
       100.0 * count(*) FILTER (WHERE NOT is_fraud) / count(*) AS legit_pct,
       100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_pct
FROM (SELECT *, {key_sql} FROM {source}) s
WHERE is_fraud IS NOT NULL AND {where}
GROUP BY {key_names}"""


CONVERT_TO_USD = f"WITH {USD_TRANSACTIONS_CTE} SELECT * FROM usd"

DAILY_RATES_LONG = """
WITH rates AS (SELECT DISTINCT * REPLACE (CAST(USD AS DOUBLE) AS USD) FROM fx_rates)
SELECT date, currency, CAST(rate AS DOUBLE) AS rate
FROM rates UNPIVOT INCLUDE NULLS (rate FOR currency IN (COLUMNS(* EXCLUDE (date))))"""

EXCHANGE_RATE_PER_TRANSACTION = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT transaction_id, txn_date, currency,
       CASE WHEN listing = 'unlisted' THEN 'unlisted' WHEN cell IS NULL THEN 'missing' ELSE 'listed' END AS rate_status,
       CASE WHEN listing = 'unlisted' THEN 1.0 ELSE cell END AS rate
FROM priced"""

CONVERTED_RANGE = f"WITH {USD_TRANSACTIONS_CTE} SELECT min(amount) AS min_usd, max(amount) AS max_usd FROM usd"

RATE_GAP_REPORT = f"""
WITH {USD_TRANSACTIONS_CTE},
days AS (SELECT unnest(generate_series(min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE)), INTERVAL 1 DAY)) AS d
         FROM card_txns),
grid AS (SELECT CAST(d AS DATE) AS date, k.currency FROM days, known k),
gaps AS (
  SELECT g.date, g.currency,
         CASE WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.date = g.date) THEN 'no_row'
              WHEN l.rate IS NULL THEN 'null_rate' WHEN l.rate = 0 THEN 'zero_rate' END AS problem
  FROM grid g LEFT JOIN rates_long l ON l.date = g.date AND l.currency = g.currency)
SELECT g.date, g.currency, g.problem,
       CAST((SELECT count(*) FROM card_txns t
             WHERE CAST(t.timestamp AS DATE) = g.date AND t.currency = g.currency) AS BIGINT) AS n_transactions
FROM gaps g WHERE problem IS NOT NULL"""

CALENDAR_FEATURES = """
SELECT transaction_id, timestamp, CAST(timestamp AS DATE) AS txn_date, CAST(hour(timestamp) AS INTEGER) AS hour,
       dayname(timestamp) AS day_of_week, CAST(isodow(timestamp) AS INTEGER) AS day_index
FROM card_txns"""

FLATTEN_ACTIVITY = """
SELECT transaction_id,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.num_transactions END AS last_hour_num_transactions,
  CASE WHEN last_hour_activity IS NULL THEN 0.0 ELSE last_hour_activity.total_amount END AS last_hour_total_amount,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_merchants END AS last_hour_unique_merchants,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_countries END AS last_hour_unique_countries,
  CASE WHEN last_hour_activity IS NULL THEN 0.0 ELSE last_hour_activity.max_single_amount END AS last_hour_max_single_amount
FROM card_txns"""

CLASS_AMOUNTS = f"WITH {USD_TRANSACTIONS_CTE} SELECT transaction_id, amount AS amount_usd FROM usd WHERE is_fraud = TRUE"

TABLE_SHAPE = """
SELECT 'card_txns' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'card_txns') AS n_columns
FROM card_txns
UNION ALL SELECT 'fx_rates', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'fx_rates')
FROM fx_rates"""

MISSING_VALUES = """
WITH n AS (SELECT count(*) AS rows FROM card_txns),
m AS (UNPIVOT (SELECT
  count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE card_number IS NULL) AS card_number,
  count(*) FILTER (WHERE timestamp IS NULL) AS "timestamp",
  count(*) FILTER (WHERE vendor_category IS NULL) AS vendor_category,
  count(*) FILTER (WHERE vendor_type IS NULL) AS vendor_type,
  count(*) FILTER (WHERE vendor IS NULL) AS vendor,
  count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount,
  count(*) FILTER (WHERE currency IS NULL) AS currency,
  count(*) FILTER (WHERE country IS NULL) AS country,
  count(*) FILTER (WHERE city IS NULL) AS city,
  count(*) FILTER (WHERE city_size IS NULL) AS city_size,
  count(*) FILTER (WHERE card_type IS NULL) AS card_type,
  count(*) FILTER (WHERE is_card_present IS NULL) AS is_card_present,
  count(*) FILTER (WHERE device IS NULL) AS device,
  count(*) FILTER (WHERE channel IS NULL) AS channel,
  count(*) FILTER (WHERE device_fingerprint IS NULL) AS device_fingerprint,
  count(*) FILTER (WHERE ip_address IS NULL) AS ip_address,
  count(*) FILTER (WHERE is_outside_home_country IS NULL) AS is_outside_home_country,
  count(*) FILTER (WHERE is_high_risk_vendor IS NULL) AS is_high_risk_vendor,
  count(*) FILTER (WHERE is_weekend IS NULL) AS is_weekend,
  count(*) FILTER (WHERE last_hour_activity IS NULL) AS last_hour_activity,
  count(*) FILTER (WHERE is_fraud IS NULL) AS is_fraud
  FROM card_txns) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, 100.0 * n_missing / n.rows AS pct_missing FROM m, n"""

DISTINCT_COUNTS = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT card_number) AS n_cards, count(DISTINCT vendor) AS n_vendors,
       count(DISTINCT country) AS n_countries, count(DISTINCT city) AS n_cities,
       count(DISTINCT currency) AS n_currencies
FROM card_txns"""

AMOUNT_SUMMARY = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT CAST(count(amount) AS BIGINT) AS n, min(amount) AS min, max(amount) AS max, avg(amount) AS mean,
       quantile_cont(amount, 0.5) AS median, stddev_samp(amount) AS std
FROM usd"""

TIME_SPAN = """
SELECT min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       CAST(epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS BIGINT) AS duration_us
FROM card_txns"""

_ORDER_ASC = "timestamp, transaction_id, amount ASC NULLS FIRST, is_fraud ASC NULLS FIRST"

HEAD_ROWS = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ASC}) AS INTEGER) AS position, *
FROM (SELECT * FROM usd ORDER BY {_ORDER_ASC} LIMIT 5)"""

HEAD_RATES = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, *
FROM (SELECT * FROM fx_rates ORDER BY ALL ASC NULLS FIRST LIMIT 5)"""

SEGMENT_FRAUD_TREND = """
WITH labelled AS (SELECT CAST(timestamp AS DATE) AS txn_date, * FROM card_txns WHERE is_fraud IS NOT NULL),
cells AS (
  SELECT txn_date, 'channel' AS dimension, channel AS segment, is_fraud FROM labelled
  UNION ALL SELECT txn_date, 'currency', currency, is_fraud FROM labelled WHERE currency IS NOT NULL),
usual AS (SELECT dimension, segment, 100.0 * count_if(is_fraud) / count(*) AS pct FROM cells GROUP BY ALL),
days AS (SELECT txn_date, count_if(is_fraud) AS n FROM labelled GROUP BY ALL)
SELECT txn_date, dimension, segment, CAST(count(*) AS BIGINT) AS n_total, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  100.0 * count_if(is_fraud) / count(*) AS fraud_pct, any_value(usual.pct) AS usual_fraud_pct,
  100.0 * count_if(is_fraud) / nullif(any_value(days.n), 0) AS day_fraud_share_pct
FROM cells JOIN usual USING (dimension, segment) JOIN days USING (txn_date)
GROUP BY txn_date, dimension, segment"""

TAIL_ROWS = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ASC}) AS INTEGER) AS position, *
FROM (SELECT * FROM usd ORDER BY timestamp DESC, transaction_id DESC, amount DESC NULLS LAST,
      is_fraud DESC NULLS LAST LIMIT 5)"""

CLASS_BALANCE = """
SELECT is_fraud, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / (SELECT count(*) FROM card_txns) AS pct
FROM card_txns GROUP BY is_fraud"""

_DIMENSION_PAIRS = """
  SELECT 'vendor_category' AS dimension, vendor_category AS value, is_fraud FROM card_txns
  UNION ALL SELECT 'vendor_type', vendor_type, is_fraud FROM card_txns
  UNION ALL SELECT 'card_type', card_type, is_fraud FROM card_txns
  UNION ALL SELECT 'channel', channel, is_fraud FROM card_txns
  UNION ALL SELECT 'city_size', city_size, is_fraud FROM card_txns
  UNION ALL SELECT 'is_card_present', CAST(is_card_present AS VARCHAR), is_fraud FROM card_txns
  UNION ALL SELECT 'is_outside_home_country', CAST(is_outside_home_country AS VARCHAR), is_fraud FROM card_txns
  UNION ALL SELECT 'is_high_risk_vendor', CAST(is_high_risk_vendor AS VARCHAR), is_fraud FROM card_txns
  UNION ALL SELECT 'is_weekend', CAST(is_weekend AS VARCHAR), is_fraud FROM card_txns"""

VALUE_COUNTS = f"""
SELECT dimension, value, CAST(count(*) AS BIGINT) AS n FROM ({_DIMENSION_PAIRS}) p
WHERE value IS NOT NULL GROUP BY dimension, value"""

LABEL_CROSSTAB = """
SELECT vendor, CAST(count(*) FILTER (WHERE NOT is_fraud) AS BIGINT) AS n_legit,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud
FROM card_txns WHERE vendor IS NOT NULL GROUP BY vendor"""

FRAUD_RATE_BY_WEEKDAY = """
WITH days AS (SELECT i AS day_index, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i] AS day_of_week
              FROM range(1, 8) t(i)),
c AS (SELECT isodow(timestamp) AS day_index,
             count(*) FILTER (WHERE NOT is_fraud) AS n_legit, count(*) FILTER (WHERE is_fraud) AS n_fraud
      FROM card_txns WHERE is_fraud IS NOT NULL GROUP BY 1)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week,
       CAST(coalesce(n_legit, 0) AS BIGINT) AS n_legit, CAST(coalesce(n_fraud, 0) AS BIGINT) AS n_fraud,
       CAST(coalesce(n_legit, 0) + coalesce(n_fraud, 0) AS BIGINT) AS n_total,
       100.0 * n_legit / nullif(n_legit + n_fraud, 0) AS legit_pct,
       100.0 * n_fraud / nullif(n_legit + n_fraud, 0) AS fraud_pct
FROM days d LEFT JOIN c USING (day_index)"""

FRAUD_RATE_BY_HOUR = _kernel("CAST(hour(timestamp) AS INTEGER) AS hour", "hour")
FRAUD_RATE_BY_WEEKDAY_HOUR = _kernel(
    "CAST(isodow(timestamp) AS INTEGER) AS day_index, CAST(hour(timestamp) AS INTEGER) AS hour", "day_index, hour")
FRAUD_RATE_BY_CURRENCY = _kernel("1 AS _k", "currency", where="currency IS NOT NULL")
FRAUD_RATE_BY_COUNTRY = _kernel("1 AS _k", "country", where="country IS NOT NULL")
FRAUD_RATE_BY_CITY = _kernel("1 AS _k", "city", where="city IS NOT NULL")
FRAUD_RATE_BY_CATEGORY = _kernel("1 AS _k", "dimension, value", source=f"({_DIMENSION_PAIRS})",
                                 where="value IS NOT NULL")

FRAUD_RATE_BY_FLAG = """
SELECT flag, value, 100.0 * avg(CAST(is_fraud AS INTEGER)) AS fraud_pct FROM (
  SELECT 'is_card_present' AS flag, is_card_present AS value, is_fraud FROM card_txns
  UNION ALL SELECT 'is_outside_home_country', is_outside_home_country, is_fraud FROM card_txns
  UNION ALL SELECT 'is_high_risk_vendor', is_high_risk_vendor, is_fraud FROM card_txns
  UNION ALL SELECT 'is_weekend', is_weekend, is_fraud FROM card_txns) f
WHERE is_fraud IS NOT NULL AND value IS NOT NULL GROUP BY flag, value"""

MEAN_AMOUNT_BY_CURRENCY = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT currency, avg(amount) FILTER (WHERE NOT is_fraud) AS legit_mean, avg(amount) FILTER (WHERE is_fraud) AS fraud_mean
FROM usd WHERE is_fraud IS NOT NULL AND currency IS NOT NULL GROUP BY currency"""

CURRENCY_FRAUD_OVERVIEW = f"""
WITH {USD_TRANSACTIONS_CTE},
per AS (SELECT currency, CAST(count(*) AS BIGINT) AS n_total, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud,
               100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_pct,
               avg(amount) FILTER (WHERE NOT is_fraud) AS legit_mean_usd, avg(amount) FILTER (WHERE is_fraud) AS fraud_mean_usd
        FROM usd WHERE is_fraud IS NOT NULL AND currency IS NOT NULL GROUP BY currency)
SELECT *, CAST(row_number() OVER (ORDER BY fraud_pct DESC, currency) AS INTEGER) AS rank FROM per"""


def _top(key: str, order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, {key}) AS INTEGER) AS rank, {key}, n_legit, n_fraud, n_total, legit_pct, fraud_pct
FROM ({_kernel('1 AS _k', key, where=f'{key} IS NOT NULL')}) k
QUALIFY rank <= 10"""


TOP_COUNTRIES_BY_FRAUD_RATE = _top("country", "fraud_pct DESC")
TOP_COUNTRIES_BY_VOLUME = _top("country", "n_total DESC")
TOP_CITIES_BY_FRAUD_RATE = _top("city", "fraud_pct DESC")

TOP_VENDORS_PER_CATEGORY = """
SELECT vendor_category, CAST(rank AS INTEGER) AS rank, vendor, n_fraud, n_total FROM (
  SELECT vendor_category, vendor, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud,
         CAST(count(*) AS BIGINT) AS n_total,
         row_number() OVER (PARTITION BY vendor_category ORDER BY count(*) FILTER (WHERE is_fraud) DESC, vendor) AS rank
  FROM card_txns WHERE vendor IS NOT NULL AND is_fraud IS NOT NULL
  GROUP BY vendor_category, vendor HAVING count(*) FILTER (WHERE is_fraud) > 0)
WHERE rank <= 5"""

CURRENCY_RISK_TIERS = """
WITH per AS (SELECT currency, CAST(count(*) AS BIGINT) AS n_total, 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_pct
             FROM card_txns WHERE is_fraud IS NOT NULL AND currency IS NOT NULL GROUP BY currency),
o AS (SELECT 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS overall_pct FROM card_txns WHERE is_fraud IS NOT NULL)
SELECT currency, n_total, fraud_pct, overall_pct, CAST(dense_rank() OVER (ORDER BY fraud_pct DESC) AS INTEGER) AS rank,
       CASE WHEN fraud_pct > overall_pct THEN 'high' ELSE 'low' END AS tier
FROM per, o"""

NIGHT_RISK = _kernel(
    "CASE WHEN hour(timestamp) >= 22 OR hour(timestamp) < 6 THEN 'night' ELSE 'day' END AS period", "period")

AMOUNT_REVIEW_TIERS = _kernel(
    """CASE WHEN amount IS NULL THEN 'unknown' WHEN amount >= 5000 THEN 'manual' WHEN amount >= 1000 THEN 'enhanced'
            WHEN amount >= 100 THEN 'standard' ELSE 'none' END AS tier""", "tier", source="usd")
AMOUNT_REVIEW_TIERS = f"WITH {USD_TRANSACTIONS_CTE} {AMOUNT_REVIEW_TIERS}"

AMOUNT_DESCRIBE_BY_LABEL = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT is_fraud, CAST(count(amount) AS BIGINT) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q75,
       max(amount) AS max
FROM usd WHERE is_fraud IS NOT NULL AND amount IS NOT NULL GROUP BY is_fraud"""

_ACTIVITY_LONG = f"""
  SELECT metric, is_fraud, CAST(value AS DOUBLE) AS value FROM (
    UNPIVOT (SELECT is_fraud, * EXCLUDE (transaction_id) FROM ({FLATTEN_ACTIVITY.replace('SELECT transaction_id,', 'SELECT transaction_id, is_fraud,')}))
    ON last_hour_num_transactions, last_hour_total_amount, last_hour_unique_merchants,
       last_hour_unique_countries, last_hour_max_single_amount INTO NAME metric VALUE value)
  WHERE is_fraud IS NOT NULL AND value IS NOT NULL"""

ACTIVITY_DESCRIBE_BY_LABEL = f"""
SELECT metric, is_fraud, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_ACTIVITY_LONG}) a GROUP BY metric, is_fraud"""


def _box(values_sql: str, groups: str, prefix: str = "") -> str:
    return f"""{prefix}
, v AS ({values_sql}),
q AS (SELECT {groups}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {groups}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.{groups.replace(', ', ', f.')}, q1, median, q3, iqr, lower_fence, upper_fence,
       least(min(value) FILTER (WHERE value >= lower_fence), q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= upper_fence), q3) AS upper_whisker,
       CAST(count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS BIGINT) AS n_outliers
FROM f JOIN v USING ({groups})
GROUP BY f.{groups.replace(', ', ', f.')}, q1, median, q3, iqr, lower_fence, upper_fence"""


AMOUNT_BOX_STATS = _box("SELECT is_fraud, amount AS value FROM usd WHERE is_fraud IS NOT NULL AND amount IS NOT NULL",
                        "is_fraud", prefix=f"WITH {USD_TRANSACTIONS_CTE}")
ACTIVITY_BOX_STATS = _box(_ACTIVITY_LONG, "metric, is_fraud", prefix="WITH _unused AS (SELECT 1)")

BOX_OUTLIERS = f"""
WITH {USD_TRANSACTIONS_CTE},
v AS (SELECT transaction_id, is_fraud, amount AS amount_usd FROM usd WHERE is_fraud IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT is_fraud, quantile_cont(amount_usd, 0.25) AS q1, quantile_cont(amount_usd, 0.75) AS q3 FROM v GROUP BY is_fraud)
SELECT transaction_id, is_fraud, amount_usd,
       CASE WHEN amount_usd < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM v JOIN q USING (is_fraud)
WHERE amount_usd < q1 - 1.5 * (q3 - q1) OR amount_usd > q3 + 1.5 * (q3 - q1)"""

CLASS_AMOUNT_CONTRAST = f"""
WITH {USD_TRANSACTIONS_CTE},
m AS (SELECT avg(amount) FILTER (WHERE NOT is_fraud) AS legit_mean, avg(amount) FILTER (WHERE is_fraud) AS fraud_mean,
             max(amount) FILTER (WHERE NOT is_fraud) AS legit_max, max(amount) FILTER (WHERE is_fraud) AS fraud_max
      FROM usd WHERE is_fraud IS NOT NULL)
SELECT *, fraud_mean / nullif(legit_mean, 0) AS mean_ratio, fraud_max / nullif(legit_max, 0) AS max_ratio,
       fraud_mean - legit_mean AS mean_diff FROM m"""

RULE_FLAGS = f"""
WITH {USD_TRANSACTIONS_CTE},
f AS (SELECT transaction_id, amount AS amount_usd,
             coalesce(amount > 1000, FALSE) AS over_1000,
             coalesce(currency IN ('MXN', 'BRL', 'RUB', 'NGN'), FALSE) AS risky_currency,
             coalesce(is_outside_home_country, FALSE) AS abroad,
             coalesce(NOT is_card_present, FALSE) AS card_absent,
             coalesce(amount > 1000 AND (hour(timestamp) >= 22 OR hour(timestamp) < 6), FALSE) AS night_large,
             coalesce(channel = 'pos', FALSE) AS pos_channel, is_fraud, timestamp
      FROM usd)
SELECT transaction_id, amount_usd, over_1000, risky_currency, abroad, card_absent, night_large, pos_channel,
       CAST(CAST(over_1000 AS INT) + CAST(risky_currency AS INT) + CAST(abroad AS INT) + CAST(night_large AS INT)
            + CAST(pos_channel AS INT) AS INTEGER) AS score
FROM f"""

RULE_BACKTEST_BY_DAY = f"""
WITH s AS ({RULE_FLAGS.replace('SELECT transaction_id, amount_usd, over_1000', 'SELECT is_fraud, timestamp, transaction_id, amount_usd, over_1000')})
SELECT CAST(timestamp AS DATE) AS txn_date, CAST(count(*) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE score >= 2) AS BIGINT) AS n_flagged,
       CAST(count(*) FILTER (WHERE score >= 2 AND is_fraud) AS BIGINT) AS tp,
       count(*) FILTER (WHERE score >= 2 AND is_fraud) / nullif(count(*) FILTER (WHERE score >= 2), 0) AS precision,
       count(*) FILTER (WHERE score >= 2 AND is_fraud) / nullif(count(*) FILTER (WHERE is_fraud), 0) AS recall
FROM s WHERE is_fraud IS NOT NULL GROUP BY 1"""

CLASSIFICATION_METRICS = f"""
WITH s AS ({RULE_FLAGS.replace('SELECT transaction_id, amount_usd, over_1000', 'SELECT is_fraud, transaction_id, amount_usd, over_1000')}),
l AS (SELECT * FROM s WHERE is_fraud IS NOT NULL),
pairs AS (SELECT (SELECT count(*) FROM l WHERE is_fraud) * (SELECT count(*) FROM l WHERE NOT is_fraud) AS np),
auc AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END * a.c * b.c) / max(np) AS auc
        FROM (SELECT score, count(*) AS c FROM l WHERE is_fraud GROUP BY score) a,
             (SELECT score, count(*) AS c FROM l WHERE NOT is_fraud GROUP BY score) b, pairs),
t AS (SELECT CAST(i AS INTEGER) AS threshold FROM range(1, 6) r(i)),
c AS (SELECT threshold,
             CAST(count(*) FILTER (WHERE score >= threshold AND is_fraud) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE score >= threshold AND NOT is_fraud) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE score < threshold AND is_fraud) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE score < threshold AND NOT is_fraud) AS BIGINT) AS tn
      FROM t, l GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
         / nullif((tp / nullif(tp + fp, 0)) + (tp / nullif(tp + fn, 0)), 0) AS f1, auc
FROM c, auc"""

_FEATURES = """
  SELECT CAST(card_number - (SELECT min(card_number) FROM card_txns) AS DOUBLE) AS card_number, amount, CAST(hour(timestamp) AS DOUBLE) AS hour,
    CAST(CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.num_transactions END AS DOUBLE) AS last_hour_num_transactions,
    CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.total_amount END AS last_hour_total_amount,
    CAST(CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_merchants END AS DOUBLE) AS last_hour_unique_merchants,
    CAST(CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_countries END AS DOUBLE) AS last_hour_unique_countries,
    CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.max_single_amount END AS last_hour_max_single_amount,
    CAST(is_card_present AS DOUBLE) AS is_card_present, CAST(is_outside_home_country AS DOUBLE) AS is_outside_home_country,
    CAST(is_high_risk_vendor AS DOUBLE) AS is_high_risk_vendor, CAST(is_weekend AS DOUBLE) AS is_weekend,
    CAST(is_fraud AS DOUBLE) AS is_fraud
  FROM usd"""

_FEATURE_NAMES = ["card_number", "amount", "hour", "last_hour_num_transactions", "last_hour_total_amount",
                  "last_hour_unique_merchants", "last_hour_unique_countries", "last_hour_max_single_amount",
                  "is_card_present", "is_outside_home_country", "is_high_risk_vendor", "is_weekend", "is_fraud"]


def _correlation_matrix() -> str:
    cells = []
    for a in _FEATURE_NAMES:
        for b in _FEATURE_NAMES:
            expr = ("CASE WHEN regr_count({a}, {b}) >= 2 AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                    "AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN {v} END").format(
                a=a, b=b, v="1.0" if a == b else f"corr({a}, {b})")
            cells.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {expr} AS corr FROM f")
    return f"WITH {USD_TRANSACTIONS_CTE}, f AS ({_FEATURES})\n" + "\nUNION ALL ".join(cells)


CORRELATION_MATRIX = _correlation_matrix()

TARGET_CORRELATIONS = f"""
SELECT feature_a AS feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature_a) AS INTEGER) AS rank
FROM ({CORRELATION_MATRIX}) m WHERE feature_b = 'is_fraud'"""

CORRELATION_PAIRS = f"""
SELECT feature_a, feature_b, corr FROM ({CORRELATION_MATRIX}) m
WHERE list_position({_FEATURE_NAMES!r}, feature_a) > list_position({_FEATURE_NAMES!r}, feature_b)"""

NUMERIC_FEATURE_MATRIX = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT card_number, amount, CAST(hour(timestamp) AS INTEGER) AS hour,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.num_transactions END AS last_hour_num_transactions,
  CASE WHEN last_hour_activity IS NULL THEN 0.0 ELSE last_hour_activity.total_amount END AS last_hour_total_amount,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_merchants END AS last_hour_unique_merchants,
  CASE WHEN last_hour_activity IS NULL THEN 0 ELSE last_hour_activity.unique_countries END AS last_hour_unique_countries,
  CASE WHEN last_hour_activity IS NULL THEN 0.0 ELSE last_hour_activity.max_single_amount END AS last_hour_max_single_amount,
  CAST(is_card_present AS INTEGER) AS is_card_present, CAST(is_outside_home_country AS INTEGER) AS is_outside_home_country,
  CAST(is_high_risk_vendor AS INTEGER) AS is_high_risk_vendor, CAST(is_weekend AS INTEGER) AS is_weekend,
  CAST(is_fraud AS INTEGER) AS is_fraud
FROM usd"""

RATE_COVERAGE = """
SELECT min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT date) AS BIGINT) AS n_dates,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'fx_rates' AND column_name <> 'date') AS currencies
FROM fx_rates"""

# Deduplicated transactions: ids with exactly one distinct record.
DEDUPED_CTE = """
distinct_records AS (SELECT DISTINCT * FROM card_txns),
single_ids AS (SELECT transaction_id FROM distinct_records GROUP BY transaction_id HAVING count(*) = 1),
dedup AS (SELECT d.* FROM distinct_records d JOIN single_ids USING (transaction_id))
"""

DEDUPE_TRANSACTIONS = f"WITH {DEDUPED_CTE} SELECT * FROM dedup"

_PRIOR = "ORDER BY timestamp, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

TIME_FEATURES = f"""
WITH {DEDUPED_CTE}
SELECT transaction_id, customer_id, CAST(month(timestamp) AS INTEGER) AS month,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id))) / 1e6
         AS secs_since_prev,
       CAST(count(*) OVER (PARTITION BY customer_id, hour(timestamp) {_PRIOR}) AS BIGINT) AS n_prev_same_hour
FROM dedup"""

TRAILING_ACTIVITY = f"""
WITH {DEDUPED_CTE}
SELECT r.transaction_id, r.customer_id,
  CAST(count(s.transaction_id) FILTER (WHERE s.timestamp >= r.timestamp - INTERVAL 1 HOUR) AS BIGINT) AS n_tx_1h,
  CAST(count(DISTINCT s.vendor) FILTER (WHERE s.timestamp >= r.timestamp - INTERVAL 1 HOUR) AS BIGINT) AS n_vendors_1h,
  CAST(count(DISTINCT s.country) FILTER (WHERE s.timestamp >= r.timestamp - INTERVAL 1 HOUR) AS BIGINT) AS n_countries_1h,
  CAST(count(s.transaction_id) AS BIGINT) AS n_tx_24h,
  CAST(count(DISTINCT s.vendor) AS BIGINT) AS n_vendors_24h,
  CAST(count(DISTINCT s.country) AS BIGINT) AS n_countries_24h
FROM dedup r LEFT JOIN dedup s
  ON s.customer_id = r.customer_id AND s.timestamp >= r.timestamp - INTERVAL 24 HOUR
 AND (s.timestamp < r.timestamp OR (s.timestamp = r.timestamp AND s.transaction_id < r.transaction_id))
GROUP BY r.transaction_id, r.customer_id"""

AMOUNT_FEATURES = f"""
WITH {USD_TRANSACTIONS_CTE}, {DEDUPED_CTE},
u AS (SELECT d.transaction_id, d.customer_id, d.timestamp, x.amount AS amount_usd
      FROM dedup d JOIN (SELECT DISTINCT transaction_id, amount FROM usd WHERE transaction_id IN (SELECT transaction_id FROM dedup)) x
      USING (transaction_id)),
w AS (SELECT *, avg(amount_usd) OVER (PARTITION BY customer_id {_PRIOR}) AS prior_mean,
             list_filter(list(amount_usd) OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id
                                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS ys
      FROM u)
SELECT transaction_id, customer_id, amount_usd,
       CASE WHEN amount_usd IS NOT NULL AND prior_mean IS NOT NULL AND prior_mean <> 0 THEN amount_usd / prior_mean END
         AS ratio_to_prior_mean,
       CASE WHEN len(ys) >= 2 THEN
         (len(ys) * list_sum(list_transform(ys, lambda y, i: y * i))
          - (len(ys) * (len(ys) + 1) / 2.0) * list_sum(ys))
         / (len(ys) * (len(ys) * (len(ys) + 1) * (2 * len(ys) + 1) / 6.0) - power(len(ys) * (len(ys) + 1) / 2.0, 2)) END
         AS slope_last_5
FROM w"""

CARD_USAGE_FEATURES = f"""
WITH {DEDUPED_CTE},
c AS (SELECT transaction_id,
             count(*) OVER (PARTITION BY card_number {_PRIOR}) AS uses,
             sum(CAST(is_card_present AS INTEGER)) OVER (PARTITION BY card_number {_PRIOR}) AS present
      FROM dedup WHERE card_number IS NOT NULL),
f AS (SELECT transaction_id, count(*) OVER (PARTITION BY card_number, device_fingerprint {_PRIOR}) AS seen
      FROM dedup WHERE card_number IS NOT NULL AND device_fingerprint IS NOT NULL AND device_fingerprint <> '')
SELECT d.transaction_id, d.card_number, CAST(c.uses AS BIGINT) AS card_prev_uses,
       CASE WHEN c.uses > 0 THEN c.present / c.uses END AS card_present_share,
       CASE WHEN f.seen IS NOT NULL THEN f.seen = 0 END AS first_device_use
FROM dedup d LEFT JOIN c USING (transaction_id) LEFT JOIN f USING (transaction_id)"""

_HOMES_CTE = """
homes AS (SELECT DISTINCT ON (customer_id, updated_at) * FROM customer_homes ORDER BY customer_id, updated_at)
"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(power(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * power(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


GEO_FEATURES = f"""
WITH {DEDUPED_CTE}, {_HOMES_CTE},
s AS (SELECT transaction_id,
             count(*) OVER (PARTITION BY customer_id, country {_PRIOR}) AS same,
             count(*) OVER (PARTITION BY customer_id {_PRIOR}) AS total
      FROM dedup WHERE country IS NOT NULL),
h AS (SELECT d.transaction_id, d.customer_id, d.country, d.city, h.home_lat, h.home_lon
      FROM dedup d ASOF LEFT JOIN homes h ON d.customer_id = h.customer_id AND d.timestamp >= h.updated_at)
SELECT h.transaction_id, h.customer_id,
       CASE WHEN s.total > 0 THEN s.same / s.total END AS prior_country_share,
       {_haversine('h.home_lat', 'h.home_lon', 'p.lat', 'p.lon')} AS home_distance_km
FROM h LEFT JOIN s USING (transaction_id)
LEFT JOIN city_places p ON p.country = h.country AND p.city = h.city"""

IMPOSSIBLE_TRAVEL = f"""
WITH {DEDUPED_CTE},
l AS (SELECT d.customer_id, d.transaction_id, d.timestamp, p.lat, p.lon,
             lag(d.transaction_id) OVER w AS prev_transaction_id, lag(d.timestamp) OVER w AS prev_ts,
             lag(p.lat) OVER w AS prev_lat, lag(p.lon) OVER w AS prev_lon
      FROM dedup d LEFT JOIN city_places p ON p.country = d.country AND p.city = d.city
      WINDOW w AS (PARTITION BY d.customer_id ORDER BY d.timestamp, d.transaction_id)),
x AS (SELECT customer_id, prev_transaction_id, transaction_id,
             {_haversine('prev_lat', 'prev_lon', 'lat', 'lon')} AS distance_km,
             (epoch_us(timestamp) - epoch_us(prev_ts)) / 3.6e9 AS hours
      FROM l)
SELECT * FROM x WHERE distance_km > 0 AND (hours = 0 OR distance_km / hours > 900)"""

CUSTOMER_RISK_PROFILE = f"""
WITH {USD_TRANSACTIONS_CTE}, {DEDUPED_CTE},
u AS (SELECT d.*, x.amount AS amount_usd FROM dedup d
      LEFT JOIN (SELECT DISTINCT transaction_id, amount FROM usd WHERE transaction_id IN (SELECT transaction_id FROM dedup)) x
      USING (transaction_id))
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_transactions, count(DISTINCT card_number) AS n_cards,
       count(DISTINCT CASE WHEN device_fingerprint <> '' THEN device_fingerprint END) AS n_devices,
       count(DISTINCT country) AS n_countries, sum(amount_usd) AS total_usd,
       100.0 * count(*) FILTER (WHERE is_fraud) / nullif(count(is_fraud), 0) AS fraud_pct,
       100.0 * count(*) FILTER (WHERE is_outside_home_country) / count(*) AS abroad_pct
FROM u GROUP BY customer_id"""

DAILY_FRAUD_TREND = f"""
WITH {USD_TRANSACTIONS_CTE}
SELECT CAST(timestamp AS DATE) AS txn_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS n_fraud,
       100.0 * count(*) FILTER (WHERE is_fraud) / nullif(count(is_fraud), 0) AS fraud_pct,
       sum(amount) AS usd_total, sum(amount) FILTER (WHERE is_fraud) AS fraud_usd_total
FROM usd GROUP BY 1"""

CURRENCY_DAILY_VOLUME = f"""
WITH {USD_TRANSACTIONS_CTE},
loc AS (SELECT transaction_id, CAST(timestamp AS DATE) AS txn_date, currency,
               CASE WHEN isnan(amount) THEN NULL ELSE amount END AS local_amount FROM card_txns),
usd_rows AS (SELECT CAST(timestamp AS DATE) AS txn_date, currency, amount FROM usd)
SELECT l.txn_date, l.currency, l.n_rows, l.local_total, u.usd_total FROM
  (SELECT txn_date, currency, CAST(count(*) AS BIGINT) AS n_rows, sum(local_amount) AS local_total
   FROM loc WHERE currency IS NOT NULL GROUP BY 1, 2) l
JOIN (SELECT txn_date, currency, sum(amount) AS usd_total FROM usd_rows WHERE currency IS NOT NULL GROUP BY 1, 2) u
USING (txn_date, currency)"""

CURRENT_CUSTOMER_HOMES = f"""
WITH {_HOMES_CTE}
SELECT customer_id, home_country, home_city, home_lat, home_lon, allowed_countries, updated_at
FROM homes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1"""

COUNTRY_ALLOWLIST_VIOLATIONS = f"""
WITH {_HOMES_CTE}
SELECT t.transaction_id, t.customer_id, t.timestamp, t.country, h.allowed_countries
FROM card_txns t ASOF JOIN homes h ON t.customer_id = h.customer_id AND t.timestamp >= h.updated_at
WHERE h.allowed_countries IS NOT NULL AND len(h.allowed_countries) > 0 AND t.country IS NOT NULL
  AND NOT list_contains(h.allowed_countries, t.country)"""

VENDOR_DAILY_SPIKES = """
WITH daily AS (SELECT vendor, CAST(timestamp AS DATE) AS txn_date, count(*) FILTER (WHERE is_fraud) AS n_fraud
               FROM card_txns WHERE vendor IS NOT NULL GROUP BY 1, 2),
span AS (SELECT vendor, min(txn_date) AS first, max(txn_date) AS last FROM daily GROUP BY vendor),
days AS (SELECT vendor, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS txn_date FROM span),
filled AS (SELECT d.vendor, d.first, d.txn_date, CAST(coalesce(x.n_fraud, 0) AS BIGINT) AS n_fraud
           FROM days d LEFT JOIN daily x USING (vendor, txn_date)),
b AS (SELECT *, avg(n_fraud) OVER (PARTITION BY vendor ORDER BY txn_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
      FROM filled)
SELECT vendor, txn_date, n_fraud, baseline FROM b
WHERE txn_date - first >= 7 AND n_fraud >= 5 AND n_fraud > 3 * baseline"""

_DEDUP_USD = f"""
{USD_TRANSACTIONS_CTE}, {DEDUPED_CTE},
du AS (SELECT d.*, x.amount AS amount_usd FROM dedup d
       LEFT JOIN (SELECT DISTINCT transaction_id, amount FROM usd WHERE transaction_id IN (SELECT transaction_id FROM dedup)) x
       USING (transaction_id))"""

AMOUNT_ANOMALY_ZSCORES = f"""
WITH {_DEDUP_USD},
k AS (SELECT * FROM du WHERE amount_usd IS NOT NULL),
s AS (SELECT customer_id, avg(amount_usd) AS m, stddev_samp(amount_usd) AS sd FROM k GROUP BY customer_id)
SELECT transaction_id, customer_id, amount_usd, CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (amount_usd - m) / sd END AS zscore
FROM k JOIN s USING (customer_id)"""

ADAPTIVE_THRESHOLDS = f"""
WITH {_DEDUP_USD},
k AS (SELECT *, CAST(timestamp AS DATE) AS txn_date FROM du WHERE amount_usd IS NOT NULL),
q AS (SELECT txn_date + 1 AS txn_date, channel, quantile_cont(amount_usd, 0.99) AS threshold FROM k GROUP BY 1, 2)
SELECT transaction_id, k.txn_date, channel, amount_usd, threshold FROM k JOIN q USING (txn_date, channel)
WHERE amount_usd > threshold"""

DRIFT_REPORT = f"""
WITH {USD_TRANSACTIONS_CTE},
v AS (SELECT CASE WHEN CAST(timestamp AS DATE) < DATE '2025-03-16' THEN 'base' ELSE 'cur' END AS period, amount, is_fraud
      FROM usd WHERE amount IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
e AS (SELECT quantile_cont(amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM v WHERE period = 'base'),
b AS (SELECT v.*, 1 + len(list_filter(e.edges, lambda x: v.amount > x)) AS bin, e.edges FROM v, e),
bins AS (SELECT i AS bin FROM range(1, 11) t(i)),
tot AS (SELECT count(*) FILTER (WHERE period = 'base') AS bt, count(*) FILTER (WHERE period = 'cur') AS ct FROM v),
per AS (SELECT bin, count(*) FILTER (WHERE period = 'base') AS base_n, count(*) FILTER (WHERE period = 'cur') AS cur_n,
               count(*) FILTER (WHERE period = 'base' AND is_fraud) AS bf, count(*) FILTER (WHERE period = 'base' AND is_fraud IS NOT NULL) AS bl,
               count(*) FILTER (WHERE period = 'cur' AND is_fraud) AS cf, count(*) FILTER (WHERE period = 'cur' AND is_fraud IS NOT NULL) AS cl
        FROM b GROUP BY bin),
r AS (SELECT CAST(bins.bin AS INTEGER) AS bin,
             CASE WHEN bins.bin > 1 THEN e.edges[bins.bin - 1] END AS lo, CASE WHEN bins.bin < 10 THEN e.edges[bins.bin] END AS hi,
             CAST(coalesce(base_n, 0) AS BIGINT) AS base_n, CAST(coalesce(cur_n, 0) AS BIGINT) AS cur_n,
             coalesce(base_n, 0) / tot.bt AS base_share, coalesce(cur_n, 0) / tot.ct AS cur_share,
             100.0 * bf / nullif(bl, 0) AS base_fraud_pct, 100.0 * cf / nullif(cl, 0) AS cur_fraud_pct
      FROM bins LEFT JOIN per USING (bin), e, tot)
SELECT *, (greatest(cur_share, 0.0001) - greatest(base_share, 0.0001))
          * ln(greatest(cur_share, 0.0001) / greatest(base_share, 0.0001)) AS psi_term FROM r"""

MERGE_LABEL_FEEDBACK = """
WITH t AS (SELECT transaction_id, CASE WHEN min(is_fraud) = max(is_fraud) THEN min(is_fraud) END AS table_label
           FROM card_txns GROUP BY transaction_id),
r AS (SELECT DISTINCT * FROM label_feedback WHERE is_fraud IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM t)),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY transaction_id
                                                     ORDER BY reported_at DESC, is_fraud DESC, source DESC) = 1)
SELECT t.transaction_id, t.table_label, CASE WHEN l.transaction_id IS NOT NULL THEN l.is_fraud ELSE t.table_label END AS label,
       coalesce(l.source, 'table') AS label_source, l.reported_at AS labelled_at
FROM t LEFT JOIN latest l USING (transaction_id)"""

LABEL_FEEDBACK_LATENCY = f"""
WITH {DEDUPED_CTE},
r AS (SELECT DISTINCT * FROM label_feedback),
j AS (SELECT r.*, d.timestamp AS ts, d.is_fraud AS tx_label, (epoch_us(r.reported_at) - epoch_us(d.timestamp)) / 8.64e10 AS days
      FROM r JOIN dedup d USING (transaction_id))
SELECT source, CAST(count(*) AS BIGINT) AS n_reports, quantile_cont(days, 0.5) AS median_days,
       CAST(count(*) FILTER (WHERE is_fraud IS NOT NULL AND tx_label IS NOT NULL AND is_fraud <> tx_label) AS BIGINT) AS n_flips
FROM j GROUP BY source"""

CURRENCY_RISK_ENCODING = """
WITH c AS (SELECT currency, count(*) FILTER (WHERE is_fraud IS NOT NULL AND timestamp < TIMESTAMP '2025-03-22 00:00:00') AS n_train,
                  count(*) FILTER (WHERE is_fraud AND timestamp < TIMESTAMP '2025-03-22 00:00:00') AS f
           FROM card_txns GROUP BY currency)
SELECT currency, CAST(n_train AS BIGINT) AS n_train,
       CASE WHEN n_train > 0 THEN f / n_train ELSE (SELECT sum(f) / sum(n_train) FROM c) END AS currency_risk
FROM c"""

VALIDATION_SPLITS = f"""
WITH {DEDUPED_CTE}
SELECT transaction_id, CASE WHEN timestamp < TIMESTAMP '2025-03-22 00:00:00' THEN 'train' ELSE 'test' END AS split,
       CAST(CASE WHEN timestamp < TIMESTAMP '2025-03-22 00:00:00'
                 THEN CAST(regexp_extract(customer_id, '^CUST_([0-9]+)$', 1) AS BIGINT) % 5 END AS INTEGER) AS fold
FROM dedup"""

TRANSACTION_QUALITY_CHECKS = f"""
WITH {USD_TRANSACTIONS_CTE},
r AS (SELECT CASE
        WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'bad_amount'
        WHEN currency IS NULL OR (currency <> 'USD' AND currency NOT IN (SELECT currency FROM known)) THEN 'bad_currency'
        WHEN currency <> 'USD' AND (cell IS NULL OR cell = 0) THEN 'no_rate'
        WHEN card_number IS NULL OR NOT (
          (SELECT sum(CASE WHEN i % 2 = 1 THEN (CASE WHEN 2 * CAST(ch AS INT) > 9 THEN 2 * CAST(ch AS INT) - 9 ELSE 2 * CAST(ch AS INT) END)
                           ELSE CAST(ch AS INT) END)
           FROM (SELECT unnest(string_split(reverse(CAST(card_number AS VARCHAR)), '')) AS ch,
                        generate_subscripts(string_split(reverse(CAST(card_number AS VARCHAR)), ''), 1) - 1 AS i)) % 10 = 0)
          THEN 'bad_card'
        WHEN country IS NULL OR country NOT IN (SELECT country FROM city_places) THEN 'bad_country'
        WHEN is_fraud IS NULL THEN 'no_label' END AS reason
      FROM priced),
reasons AS (SELECT unnest(['bad_amount', 'bad_currency', 'no_rate', 'bad_card', 'bad_country', 'no_label']) AS reason)
SELECT reason, CAST((SELECT count(*) FROM r WHERE r.reason = reasons.reason) AS BIGINT) AS n_rows FROM reasons"""

_FEED_CHECKED = """
checked AS (
  SELECT *, CASE
    WHEN payload IS NULL OR NOT coalesce(json_valid(payload), FALSE) OR json_type(payload) <> 'OBJECT' THEN 'not_json'
    WHEN coalesce(json_type(payload, '$.transaction_id'), 'NULL') <> 'VARCHAR'
      OR coalesce(json_type(payload, '$.customer_id'), 'NULL') <> 'VARCHAR'
      OR coalesce(json_type(payload, '$.timestamp'), 'NULL') <> 'VARCHAR' THEN 'missing_field'
    WHEN NOT regexp_full_match(json_extract_string(payload, '$.timestamp'), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
      THEN 'bad_timestamp'
    WHEN json_type(payload, '$.amount') IS NOT NULL AND json_type(payload, '$.amount') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
      THEN 'bad_amount' END AS reason
  FROM txn_feed)
"""

FEED_QUARANTINE = f"""
WITH {_FEED_CHECKED}
SELECT topic_partition, "offset", received_at, msg_key, payload, reason FROM checked WHERE reason IS NOT NULL"""

FEED_LATENESS_PROFILE = f"""
WITH {_FEED_CHECKED},
v AS (SELECT (epoch_us(received_at) - epoch_us(CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP))) / 1e6 AS late
      FROM checked WHERE reason IS NULL)
SELECT CASE WHEN late < 0 THEN 'negative' WHEN late < 60 THEN '<1m' WHEN late < 3600 THEN '1m-1h'
            WHEN late < 21600 THEN '1h-6h' WHEN late < 86400 THEN '6h-1d' ELSE '>=1d' END AS bucket,
       CAST(count(*) AS BIGINT) AS n_messages, max(late) AS max_lateness_s
FROM v GROUP BY 1"""

DEVICE_SHARING_RINGS = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT customer_id, device_fingerprint AS device FROM card_txns
  WHERE device_fingerprint IS NOT NULL AND device_fingerprint <> '' AND customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM edges a JOIN edges b USING (device)),
reach(src, dst) AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (SELECT src AS customer_id, min(dst) AS ring_id FROM reach GROUP BY src),
sized AS (SELECT customer_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM comp)
SELECT customer_id, ring_id, CAST(ring_size AS BIGINT) AS ring_size FROM sized WHERE ring_size >= 2"""


CARD_TESTING_BURSTS = """
WITH rates AS (SELECT DISTINCT * FROM fx_rates),
rates_no_base AS (SELECT * EXCLUDE (USD) FROM rates),
rates_long AS (FROM rates_no_base UNPIVOT INCLUDE NULLS (rate FOR currency IN (COLUMNS(* EXCLUDE (date))))),
a AS (SELECT DISTINCT * FROM card_auths WHERE card_number IS NOT NULL),
p AS (SELECT a.auth_id, a.card_number, a.paid_at, a.vendor,
             CASE WHEN isnan(a.amount) THEN NULL WHEN a.currency IN (SELECT currency FROM rates_long) THEN a.amount / nullif(r.rate, 0)
                  ELSE a.amount END AS amount_usd
      FROM a LEFT JOIN rates_long r ON r.date = CAST(a.paid_at AS DATE) AND r.currency = a.currency),
small AS (SELECT * FROM p WHERE amount_usd > 0 AND amount_usd <= 5),
ends AS (SELECT DISTINCT card_number, paid_at FROM small),
bursts AS (SELECT e.card_number, e.paid_at AS burst_end, count(*) AS n_small, count(DISTINCT s.vendor) AS n_vendors
           FROM ends e JOIN small s ON s.card_number = e.card_number AND s.paid_at BETWEEN e.paid_at - INTERVAL 10 MINUTE AND e.paid_at
           GROUP BY 1, 2 HAVING count(DISTINCT s.vendor) >= 5)
SELECT p.auth_id, p.card_number, p.paid_at, p.amount_usd, b.burst_end, b.n_small, b.n_vendors
FROM p JOIN bursts b ON b.card_number = p.card_number AND b.burst_end >= p.paid_at - INTERVAL 60 MINUTE AND b.burst_end < p.paid_at
WHERE p.amount_usd >= 100
QUALIFY row_number() OVER (PARTITION BY p.auth_id ORDER BY b.burst_end DESC) = 1"""


def _usual(column: str) -> str:
    return f"""(SELECT folded, spelling AS {column}_usual FROM (
      SELECT lower(trim({column}, ' ')) AS folded, trim({column}, ' ') AS spelling, count(*) AS n FROM card_txns WHERE {column} IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, spelling) = 1)"""


CLEAN_TRANSACTIONS = f"""
WITH {DEDUPED_CTE},
rates AS (SELECT DISTINCT * FROM fx_rates),
rates_long AS (FROM (SELECT * EXCLUDE (USD) FROM rates) UNPIVOT INCLUDE NULLS (rate FOR code IN (COLUMNS(* EXCLUDE (date))))),
labels AS ({MERGE_LABEL_FEEDBACK}),
c AS (SELECT d.* REPLACE (upper(trim(d.currency, ' ')) AS currency, v.vendor_usual AS vendor, k.country_usual AS country, l.label AS is_fraud)
      FROM dedup d LEFT JOIN {_usual("vendor")} v ON v.folded = lower(trim(d.vendor, ' '))
      LEFT JOIN {_usual("country")} k ON k.folded = lower(trim(d.country, ' ')) LEFT JOIN labels l ON l.transaction_id = d.transaction_id)
SELECT c.*, CASE WHEN isnan(c.amount) THEN NULL WHEN c.currency = 'USD' THEN c.amount ELSE c.amount / nullif(r.rate, 0) END AS amount_usd
FROM c LEFT JOIN rates_long r ON r.date = CAST(c.timestamp AS DATE) AND r.code = c.currency"""

CUSTOMER_COUNTRY_ALLOWLISTS = f"""
WITH {DEDUPED_CTE},
homes AS ({CURRENT_CUSTOMER_HOMES}),
labels AS ({MERGE_LABEL_FEEDBACK}),
found AS (SELECT customer_id, home_country AS country FROM homes
          UNION ALL SELECT customer_id, unnest(allowed_countries) FROM homes
          UNION ALL SELECT d.customer_id, d.country FROM dedup d JOIN labels l USING (transaction_id) WHERE l.label = false
          UNION ALL SELECT customer_id, NULL FROM card_txns
          UNION ALL SELECT customer_id, NULL FROM homes)
SELECT customer_id, coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []) AS countries FROM found GROUP BY 1"""

BEHAVIOUR_SEQUENCE_ANOMALIES = f"""
WITH {DEDUPED_CTE},
o AS (SELECT *, lag(vendor_category) OVER w AS prev_category, row_number() OVER w AS place FROM dedup
      WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)),
s AS (SELECT transaction_id, customer_id, prev_category, vendor_category AS category, CAST(timestamp AS DATE) AS d, place FROM o WHERE place > 1),
own AS (SELECT t.transaction_id, count(*) FILTER (WHERE e.category = t.category) AS pair, count(e.d) AS n
        FROM s t LEFT JOIN s e ON e.customer_id = t.customer_id AND e.prev_category = t.prev_category AND e.d < t.d GROUP BY 1),
daily AS (SELECT prev_category, category, d, count(*) AS n FROM s GROUP BY ALL),
days AS (SELECT DISTINCT prev_category, category, d FROM s),
general AS (SELECT x.prev_category, x.category, x.d, coalesce(sum(y.n) FILTER (WHERE y.prev_category = x.prev_category AND y.category = x.category), 0) AS pair,
                   coalesce(sum(y.n) FILTER (WHERE y.prev_category = x.prev_category), 0) AS n, count(DISTINCT y.category) AS v
            FROM days x LEFT JOIN daily y ON y.d < x.d GROUP BY ALL),
p AS (SELECT s.*, -ln((own.pair + 10 * (g.pair + 1) / (g.n + g.v + 1)) / (own.n + 10)) AS surprise
      FROM s JOIN own USING (transaction_id) JOIN general g USING (prev_category, category, d))
SELECT transaction_id, customer_id, prev_category, category, surprise,
       avg(surprise) OVER (PARTITION BY customer_id ORDER BY place ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_surprise FROM p"""

TIME_OF_DAY_ANOMALIES = f"""
WITH {DEDUPED_CTE},
a AS (SELECT transaction_id, customer_id, timestamp, 2 * pi() * (epoch_us(timestamp) % 86400000000) / 86400000000 AS t FROM dedup),
m AS (SELECT *, count(*) OVER w AS n, avg(cos(t)) OVER w AS c, avg(sin(t)) OVER w AS s FROM a
      WINDOW w AS (PARTITION BY customer_id {_PRIOR})),
u AS (SELECT *, sqrt(c * c + s * s) AS r, CASE WHEN sqrt(c * c + s * s) >= 0.000001 THEN (atan2(s, c) * 12 / pi() + 24) % 24 END AS h FROM m WHERE n >= 5),
o AS (SELECT *, least(abs(t * 12 / pi() - h), 24 - abs(t * 12 / pi() - h)) AS off FROM u)
SELECT transaction_id, customer_id, n AS n_earlier, round(r, 6) AS concentration, round(h, 6) % 24 AS usual_hour, round(off, 6) AS hours_off,
       round(off / greatest(1, 12 / pi() * sqrt(-2 * ln(least(r, 1)))), 6) AS zscore FROM o"""

FRAUD_RATE_CHANGE_POINTS = """
WITH l AS (SELECT CAST(timestamp AS DATE) AS day, is_fraud, unnest(['channel', 'currency', 'country', 'vendor_category']) AS dimension,
                  unnest([channel, currency, country, vendor_category]) AS segment FROM card_txns WHERE is_fraud IS NOT NULL),
d AS (SELECT dimension, segment, day, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f FROM l WHERE segment IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY dimension, segment ORDER BY day) AS nd, sum(f) OVER (PARTITION BY dimension, segment ORDER BY day) AS fd,
             sum(n) OVER (PARTITION BY dimension, segment) AS na, sum(f) OVER (PARTITION BY dimension, segment) AS fa,
             lead(day) OVER (PARTITION BY dimension, segment ORDER BY day) AS change_date FROM d),
b AS (SELECT * FROM c WHERE change_date IS NOT NULL AND fa > 0 AND fa < na
      QUALIFY row_number() OVER (PARTITION BY dimension, segment ORDER BY abs(na * fd - fa * nd) DESC, day) = 1)
SELECT dimension, segment, change_date, 100.0 * fd / nd AS pct_before, 100.0 * (fa - fd) / (na - nd) AS pct_after,
       abs(na * fd - fa * nd) / sqrt(CAST(na AS DOUBLE) * fa * (na - fa)) AS statistic,
       abs(na * fd - fa * nd) / sqrt(CAST(na AS DOUBLE) * fa * (na - fa)) > 1.63 AS changed FROM b"""

COMPROMISED_VENDORS = f"""
WITH clean AS ({CLEAN_TRANSACTIONS}),
rows AS (SELECT card_number, vendor, timestamp, is_fraud FROM clean WHERE card_number IS NOT NULL),
visits AS (SELECT card_number, vendor, min(timestamp) AS u FROM rows WHERE vendor IS NOT NULL GROUP BY ALL),
frauds AS (SELECT card_number, min(timestamp) AS f FROM rows WHERE is_fraud GROUP BY ALL),
counted AS (SELECT vendor, coalesce(f <= u + INTERVAL 7 DAY, false) AS hit FROM visits LEFT JOIN frauds USING (card_number)
            WHERE (f IS NULL OR f > u) AND u + INTERVAL 7 DAY <= (SELECT max(timestamp) FROM rows)),
usual AS (SELECT 100.0 * count(*) FILTER (WHERE hit) / count(*) AS pct FROM counted)
SELECT vendor, count(*) AS n_cards, count(*) FILTER (WHERE hit) AS n_hit, 100.0 * count(*) FILTER (WHERE hit) / count(*) AS hit_pct,
       (SELECT pct FROM usual) AS usual_pct, 100.0 * count(*) FILTER (WHERE hit) / count(*) / (SELECT nullif(pct, 0) FROM usual) AS lift
FROM counted GROUP BY vendor"""

_CONDITIONS = ", ".join(f"'{p}=' || CAST({p} AS VARCHAR)" for p in [
    "vendor_category", "vendor_type", "card_type", "channel", "city_size", "is_card_present", "is_outside_home_country", "is_high_risk_vendor",
    "is_weekend", "currency", "country", "over_1000", "night"])

FRAUD_PATTERNS = f"""
WITH {USD_TRANSACTIONS_CTE},
p AS (SELECT *, coalesce(amount > 1000, false) AS over_1000, hour(timestamp) >= 22 OR hour(timestamp) < 6 AS night FROM usd WHERE is_fraud IS NOT NULL),
g AS (SELECT list_filter([{_CONDITIONS}], lambda x: x IS NOT NULL) AS c, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f FROM p GROUP BY 1),
one AS (SELECT c, n, f, unnest(c) AS x FROM g),
two AS (SELECT c, n, f, x, unnest(c) AS y FROM one),
two_up AS (SELECT * FROM two WHERE y > x),
three AS (SELECT n, f, x, y, unnest(c) AS z FROM two_up),
every AS (SELECT [x] AS conditions, n, f FROM one UNION ALL SELECT [x, y], n, f FROM two_up UNION ALL SELECT [x, y, z], n, f FROM three WHERE z > y),
s AS (SELECT conditions, CAST(sum(n) AS HUGEINT) AS n, CAST(sum(f) AS HUGEINT) AS f FROM every GROUP BY 1),
a AS (SELECT sum(n) AS n, sum(f) AS f FROM g),
k AS (SELECT s.* FROM s, a WHERE s.n * 200 >= a.n AND s.f > 0 AND s.f * a.n >= 2 * s.n * a.f)
SELECT conditions, CAST(k.n AS BIGINT) AS n_total, CAST(k.f AS BIGINT) AS n_fraud, 100.0 * k.f / k.n AS fraud_pct, (k.f / k.n) / (a.f / a.n) AS lift
FROM k, a WHERE NOT EXISTS (SELECT 1 FROM s WHERE len(s.conditions) < len(k.conditions) AND list_has_all(k.conditions, s.conditions)
                            AND k.f * 100 * s.n < 110 * s.f * k.n)"""
