"""DuckDB SQL stating what the exactly specified forecast-side jobs return.

The fitted seasonal ARIMA forecasts have no closed form; their tests check
properties (bounds, flat and weekly series, coverage) instead.
"""

from ledgerlens.plans.batch_sql import COUNTRY_DAILY_SERIES

SEASONAL_MEAN_FORECAST_BY_COUNTRY = f"""
WITH series AS ({COUNTRY_DAILY_SERIES}),
stats AS (
  SELECT recipient_country, dayofweek(date) AS wd, AVG(daily_amount) AS m, STDDEV_SAMP(daily_amount) AS s
  FROM series GROUP BY 1, 2
),
future AS (
  SELECT k.recipient_country, CAST(r.range AS DATE) AS date
  FROM (SELECT DISTINCT recipient_country FROM series) k
  CROSS JOIN range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-01-08', INTERVAL 1 DAY) r
)
SELECT f.date, f.recipient_country,
       greatest(st.m, 0) / 100 AS daily_amount,
       greatest(st.m - 1.2815515655446004 * st.s, 0) / 100 AS ci_80_lower,
       greatest(st.m + 1.2815515655446004 * st.s, 0) / 100 AS ci_80_upper
FROM future f
LEFT JOIN stats st ON st.recipient_country IS NOT DISTINCT FROM f.recipient_country AND st.wd = dayofweek(f.date)
"""

HOLIDAY_CALENDAR_US = """
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY)),
names AS (SELECT day, list_sort(list(DISTINCT holiday)) AS holiday_names FROM holiday_calendar WHERE region = 'US' GROUP BY 1)
SELECT d.date, CAST(CASE WHEN n.day IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
       COALESCE(n.holiday_names, CAST([] AS VARCHAR[])) AS holiday_names
FROM days d LEFT JOIN names n ON n.day = d.date
"""

HOLIDAY_EFFECT_BY_COUNTRY = f"""
WITH series AS ({COUNTRY_DAILY_SERIES}),
hol AS (SELECT DISTINCT day FROM holiday_calendar WHERE region = 'US'),
flagged AS (SELECT s.*, h.day IS NOT NULL AS is_holiday FROM series s LEFT JOIN hol h ON h.day = s.date)
SELECT recipient_country,
       COUNT(CASE WHEN is_holiday THEN 1 END) AS holiday_days,
       AVG(CASE WHEN is_holiday THEN daily_amount END) AS holiday_mean,
       AVG(CASE WHEN NOT is_holiday THEN daily_amount END) AS other_mean,
       AVG(CASE WHEN is_holiday THEN daily_amount END) / NULLIF(AVG(CASE WHEN NOT is_holiday THEN daily_amount END), 0) AS ratio
FROM flagged GROUP BY 1
"""
