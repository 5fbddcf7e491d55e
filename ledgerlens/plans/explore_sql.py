"""DuckDB SQL stating what the exploratory and data-quality jobs return.

Approximate summaries have no exact statement here; their tests compare
them with exact counts within the stated error.
"""

from ledgerlens.plans.batch_sql import ENRICHED_PAYOUTS, _day

_D = _day("date")
_MONTH = f"date_trunc('month', {_D})"

TOP_RECIPIENTS_BY_AMOUNT = """
WITH per AS (
  SELECT recipient_id, SUM(amount) AS amount, COUNT(*) AS rows, COUNT(DISTINCT platform_id) AS platforms
  FROM payouts WHERE recipient_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, recipient_id) AS INTEGER) AS rank,
       recipient_id, CAST(amount AS BIGINT) AS amount, rows, platforms
FROM per ORDER BY amount DESC, recipient_id LIMIT 100
"""

DORMANT_PLATFORMS = f"""
WITH d AS (SELECT platform_id, {_D} AS day, amount FROM payouts WHERE platform_id IS NOT NULL AND date IS NOT NULL)
SELECT platform_id,
       MIN(day) AS first_day,
       MAX(CASE WHEN day <= DATE '2018-12-31' THEN day END) AS last_day,
       CAST(COALESCE(SUM(CASE WHEN day BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' THEN amount END), 0) AS BIGINT) AS amount_2018,
       CAST(date_diff('day', MAX(CASE WHEN day <= DATE '2018-12-31' THEN day END), DATE '2018-12-31') AS INTEGER) AS days_silent
FROM d GROUP BY platform_id
HAVING MIN(day) <= DATE '2018-12-02'
   AND COUNT(CASE WHEN day BETWEEN DATE '2018-12-03' AND DATE '2018-12-31' THEN 1 END) = 0
"""

COHORT_RETENTION_MATRIX = f"""
WITH d AS (SELECT platform_id, {_D} AS day, amount FROM payouts WHERE platform_id IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT platform_id, MIN(day) AS first_day FROM d GROUP BY 1),
cohorts AS (
  SELECT platform_id, CAST(date_trunc('month', first_day) AS DATE) AS cohort_month FROM firsts
  WHERE first_day BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
months AS (SELECT CAST(range AS DATE) AS activity_month FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 MONTH)),
active AS (
  SELECT DISTINCT platform_id, CAST(date_trunc('month', day) AS DATE) AS activity_month FROM d
  WHERE amount > 0 AND day BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
)
SELECT s.cohort_month, m.activity_month, s.cohort_size,
       COUNT(a.platform_id) AS active_platforms,
       CAST(COUNT(a.platform_id) AS DOUBLE) / s.cohort_size AS retention
FROM sizes s JOIN months m ON m.activity_month >= s.cohort_month
LEFT JOIN cohorts c ON c.cohort_month = s.cohort_month
LEFT JOIN active a ON a.platform_id = c.platform_id AND a.activity_month = m.activity_month
GROUP BY 1, 2, 3
"""

NEW_RECIPIENTS_BY_MONTH = f"""
WITH d AS (SELECT recipient_id, platform_id, {_D} AS day FROM payouts WHERE recipient_id IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT recipient_id, MIN(day) AS first_day FROM d GROUP BY 1)
SELECT CAST(date_trunc('month', f.first_day) AS DATE) AS month,
       COUNT(DISTINCT f.recipient_id) AS new_recipients,
       COUNT(DISTINCT d.platform_id) AS onboarding_platforms
FROM firsts f JOIN d ON d.recipient_id = f.recipient_id AND d.day = f.first_day
GROUP BY 1
"""

COUNTRY_FLOW_MONTHLY = f"""
WITH {ENRICHED_PAYOUTS}
SELECT CAST({_MONTH} AS DATE) AS month, platform_country, recipient_country,
       COUNT(*) AS rows, CAST(SUM(amount) AS BIGINT) AS amount,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS BIGINT) AS refund_amount
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

PLATFORM_MONTHLY_SUMMARY = f"""
SELECT platform_id, CAST({_MONTH} AS DATE) AS month, COUNT(*) AS rows,
       CAST(SUM(count) AS BIGINT) AS transactions, CAST(SUM(amount) AS BIGINT) AS amount,
       COUNT(CASE WHEN amount < 0 THEN 1 END) AS refund_rows,
       COUNT(DISTINCT recipient_id) AS distinct_recipients
FROM payouts WHERE platform_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""

RECIPIENT_PLATFORM_COUNTS = f"""
SELECT recipient_id, COUNT(DISTINCT platform_id) AS platforms, COUNT(*) AS rows,
       CAST(SUM(amount) AS BIGINT) AS amount, MIN({_D}) AS first_day
FROM payouts WHERE recipient_id IS NOT NULL GROUP BY 1
"""

MONTHLY_VOLUME_BY_INDUSTRY = f"""
WITH {ENRICHED_PAYOUTS}
SELECT CAST({_MONTH} AS DATE) AS month, platform_industry,
       CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS BIGINT) AS refund_amount,
       COUNT(DISTINCT platform_id) AS platforms, COUNT(*) AS rows
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_AMOUNT_PROFILE = f"""
WITH {ENRICHED_PAYOUTS},
per AS (
  SELECT platform_industry, CAST(dayofweek({_D}) + 1 AS INTEGER) AS day_of_week, COUNT(*) AS rows,
         CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount, COUNT(CASE WHEN amount < 0 THEN 1 END) AS refund_rows
  FROM enriched WHERE {_D} BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' GROUP BY 1, 2
)
SELECT *, CAST(amount AS DOUBLE) / NULLIF(SUM(amount) OVER (PARTITION BY platform_industry), 0) AS share FROM per
"""

NEW_VS_EXISTING_VOLUME = f"""
WITH {ENRICHED_PAYOUTS}
SELECT CAST({_MONTH} AS DATE) AS month, new_platform, COUNT(*) AS rows,
       CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount, COUNT(DISTINCT platform_id) AS platforms
FROM enriched WHERE {_D} BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' GROUP BY 1, 2
"""

_REASON = """CASE WHEN payout_id IS NULL THEN 'missing_payout_id'
            WHEN date IS NULL THEN 'missing_date'
            WHEN platform_id IS NULL THEN 'missing_platform'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN count < 1 THEN 'bad_count' END"""

PAYOUTS_QUARANTINE = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM payouts) WHERE reason IS NOT NULL
"""

PAYOUTS_INGEST_BATCH = f"""
SELECT DISTINCT * FROM payouts WHERE ({_REASON}) IS NULL
"""

PAYOUTS_DEDUP = """
SELECT DISTINCT * FROM payouts
"""

LATE_PAYOUT_REPORT = f"""
WITH d AS (SELECT DISTINCT * FROM payouts WHERE date IS NOT NULL)
SELECT CAST({_MONTH} AS DATE) AS month, COUNT(*) AS rows,
       COUNT(CASE WHEN epoch_us(received_at) - epoch_us(date) > 24 * 3600000000 THEN 1 END) AS late_rows,
       COUNT(CASE WHEN epoch_us(received_at) - epoch_us(date) > 30 * 86400000000 THEN 1 END) AS very_late_rows,
       MAX((epoch_us(received_at) - epoch_us(date)) / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1
"""

MERCHANT_DIMENSION_CHECK = """
SELECT 'industries' AS table_name, merchant_id, COUNT(*) AS rows, COUNT(DISTINCT industry) AS distinct_values,
       bool_or(industry IS NULL) AS has_null
FROM industries GROUP BY merchant_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'countries', merchant_id, COUNT(*), COUNT(DISTINCT country), bool_or(country IS NULL)
FROM countries GROUP BY merchant_id HAVING COUNT(*) >= 2
"""

UNMATCHED_DIMENSION_REPORT = """
WITH roles AS (
  SELECT 'platform' AS role, platform_id AS merchant_id, amount FROM payouts
  UNION ALL
  SELECT 'recipient', recipient_id, amount FROM payouts
),
dims AS (
  SELECT 'industry' AS dimension, merchant_id FROM industries
  UNION
  SELECT 'country', merchant_id FROM countries
),
pairs AS (SELECT r.role, d.dimension FROM (SELECT DISTINCT role FROM roles) r CROSS JOIN (VALUES ('industry'), ('country')) d(dimension))
SELECT p.role, p.dimension,
       COUNT(r.role) AS rows,
       CAST(COALESCE(SUM(r.amount), 0) AS BIGINT) AS amount
FROM pairs p
LEFT JOIN roles r ON r.role = p.role
  AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = p.dimension AND d.merchant_id = r.merchant_id)
GROUP BY 1, 2
"""

RECIPIENT_CONCENTRATION_BY_PLATFORM = f"""
WITH d AS (
  SELECT platform_id, recipient_id, {_D} AS day, amount FROM payouts
  WHERE platform_id IS NOT NULL AND recipient_id IS NOT NULL AND amount > 0 AND date IS NOT NULL
),
per AS (
  SELECT platform_id, CAST(date_trunc('month', day) AS DATE) AS month, recipient_id, SUM(amount) AS a
  FROM d WHERE day BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' GROUP BY 1, 2, 3
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY platform_id, month ORDER BY a DESC, recipient_id) AS rn FROM per)
SELECT platform_id, month, COUNT(*) AS recipients, CAST(SUM(a) AS BIGINT) AS amount,
       MAX(CASE WHEN rn = 1 THEN recipient_id END) AS top_recipient_id,
       CAST(MAX(CASE WHEN rn = 1 THEN a END) AS BIGINT) AS top_recipient_amount,
       CAST(MAX(CASE WHEN rn = 1 THEN a END) AS DOUBLE) / CAST(SUM(a) AS DOUBLE) AS top_share,
       SUM(CAST(a AS DOUBLE) * CAST(a AS DOUBLE)) / (CAST(SUM(a) AS DOUBLE) * CAST(SUM(a) AS DOUBLE)) AS hhi
FROM ranked GROUP BY 1, 2
"""

MERCHANTS_RESOLVED = r"""
WITH labels AS (
  SELECT 'industry' AS kind, merchant_id, industry AS label FROM industries
  UNION ALL SELECT 'country', merchant_id, country FROM countries
), rows AS (
  SELECT kind, lower(trim(merchant_id, e' \t\r\n')) AS merchant_id, NULLIF(trim(label, e' \t\r\n'), '') AS spelling
  FROM labels WHERE merchant_id IS NOT NULL
), spellings AS (
  SELECT kind, lower(spelling) AS label, spelling FROM rows WHERE spelling IS NOT NULL
  GROUP BY kind, lower(spelling), spelling
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kind, lower(spelling) ORDER BY COUNT(*) DESC, spelling) = 1
), votes AS (
  SELECT kind, merchant_id, lower(spelling) AS label, COUNT(*) AS n FROM rows WHERE spelling IS NOT NULL GROUP BY ALL
), winners AS (
  SELECT kind, merchant_id, label, COUNT(*) OVER (PARTITION BY kind, merchant_id) AS labels FROM votes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kind, merchant_id ORDER BY n DESC, label) = 1
)
SELECT m.merchant_id,
       MAX(CASE WHEN w.kind = 'industry' THEN s.spelling END) AS industry,
       MAX(CASE WHEN w.kind = 'country' THEN s.spelling END) AS country,
       COALESCE(MAX(w.labels), 0) > 1 AS has_conflict
FROM (SELECT DISTINCT merchant_id FROM rows) m
LEFT JOIN winners w USING (merchant_id)
LEFT JOIN spellings s ON s.kind = w.kind AND s.label = w.label
GROUP BY m.merchant_id
"""

MONTHLY_VOLUME_AS_KNOWN = f"""
WITH once AS (
  SELECT DISTINCT payout_id, CAST({_MONTH} AS DATE) AS month, amount, {_day("received_at")} AS received
  FROM payouts WHERE date IS NOT NULL
), ends AS (
  SELECT DISTINCT last_day(CAST(range AS DATE)) AS as_of
  FROM range((SELECT CAST(MIN(month) AS TIMESTAMP) FROM once), (SELECT CAST(MAX(received) + 1 AS TIMESTAMP) FROM once), INTERVAL 1 DAY)
), known AS (
  SELECT m.month, e.as_of,
         (SELECT COUNT(*) FROM once o WHERE o.month = m.month AND o.received <= e.as_of) AS payouts,
         (SELECT CAST(COALESCE(SUM(o.amount), 0) AS BIGINT) FROM once o WHERE o.month = m.month AND o.received <= e.as_of) AS amount
  FROM (SELECT DISTINCT month FROM once) m JOIN ends e ON e.as_of >= m.month
)
SELECT *, amount - LAG(amount) OVER (PARTITION BY month ORDER BY as_of) AS amount_change FROM known
"""

VOLUME_GROWTH_BRIDGE = f"""
WITH once AS (
  SELECT DISTINCT payout_id, platform_id, CAST({_MONTH} AS DATE) AS month, amount
  FROM payouts WHERE date IS NOT NULL AND platform_id IS NOT NULL
), monthly AS (
  SELECT platform_id, month, COALESCE(SUM(amount), 0) AS volume, MIN(month) OVER (PARTITION BY platform_id) AS first_month
  FROM once GROUP BY platform_id, month
), earlier AS (
  SELECT platform_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, volume FROM monthly
), both_months AS (
  SELECT month, CASE WHEN m.volume IS NULL THEN 'stopped' WHEN month = m.first_month THEN 'new' WHEN e.volume IS NULL THEN 'returned'
                     WHEN m.volume > e.volume THEN 'grown' ELSE 'shrunk' END AS driver,
         COALESCE(m.volume, 0) - COALESCE(e.volume, 0) AS change
  FROM monthly m FULL JOIN earlier e USING (platform_id, month)
)
SELECT month, driver, COUNT(*) AS platforms, CAST(SUM(change) AS BIGINT) AS amount_change
FROM both_months WHERE month <= (SELECT MAX(month) FROM once) GROUP BY month, driver
"""

# The exact numbers that the estimates of the recipient reach come close to.
EXACT_RECIPIENT_REACH = f"""
WITH dated AS (
  SELECT DISTINCT {_D} AS day, platform_id, recipient_id FROM payouts WHERE date IS NOT NULL AND recipient_id IS NOT NULL
), scoped AS (
  SELECT 'all' AS scope, NULL AS scope_value, day, recipient_id FROM dated
  UNION SELECT 'country', country, day, recipient_id FROM dated LEFT JOIN countries ON merchant_id = recipient_id
  UNION SELECT 'industry', industry, day, recipient_id FROM dated LEFT JOIN industries ON merchant_id = platform_id
), ends AS (
  SELECT DISTINCT last_day(CAST(range AS DATE)) AS period_end
  FROM range((SELECT CAST(MIN(day) AS TIMESTAMP) FROM dated), (SELECT CAST(MAX(day) + 1 AS TIMESTAMP) FROM dated), INTERVAL 1 DAY)
)
SELECT scope, scope_value, period_end, days, COUNT(DISTINCT recipient_id) AS recipients
FROM scoped JOIN ends ON day <= period_end CROSS JOIN (SELECT UNNEST([7, 28, 90, 365]) AS days)
WHERE day > period_end - CAST(days AS INTEGER)
GROUP BY ALL
"""
