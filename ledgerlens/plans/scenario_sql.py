"""DuckDB SQL stating what the scenario jobs return for the stored draws."""

from ledgerlens.plans.batch_sql import EDUCATION_CURVES, FOOD_BEVERAGE_CURVES, HOSPITALITY_CURVES

SCENARIO_CURVE_LIBRARY = f"""
SELECT 'education' AS preset, platform_index AS platform_number, date_index AS day_of_year, daily_amount FROM ({EDUCATION_CURVES})
UNION ALL
SELECT 'food_beverage', platform_index, date_index, daily_amount FROM ({FOOD_BEVERAGE_CURVES})
UNION ALL
SELECT 'hospitality', platform_index, date_index, daily_amount FROM ({HOSPITALITY_CURVES})
"""

_ENTRANTS = f"""library AS ({SCENARIO_CURVE_LIBRARY}),
entrants AS (
  SELECT d.preset, d.trial, d.slot, CAST(l.day_of_year + d.start_day + d.delay AS BIGINT) AS day_of_year,
         d.multiplier * l.daily_amount AS daily_amount
  FROM scenario_draws d JOIN library l ON l.preset = d.preset AND l.platform_number = d.platform_number
  WHERE d.active AND l.day_of_year + d.start_day + d.delay <= 365
)"""

SCENARIO_ENTRANT_SERIES = f"""
WITH {_ENTRANTS}
SELECT * FROM entrants
"""

_TOTALS = f"""{_ENTRANTS},
grid AS (
  SELECT t.preset, t.trial, CAST(g.day_of_year AS BIGINT) AS day_of_year
  FROM (SELECT DISTINCT preset, trial FROM scenario_draws) t
  CROSS JOIN (SELECT range AS day_of_year FROM range(1, 366)) g
),
totals AS (
  SELECT g.preset, g.trial, g.day_of_year, CAST(COALESCE(SUM(e.daily_amount), 0) AS DOUBLE) AS daily_amount
  FROM grid g LEFT JOIN entrants e ON e.preset = g.preset AND e.trial = g.trial AND e.day_of_year = g.day_of_year
  GROUP BY 1, 2, 3
),
medians AS (
  SELECT preset, trial, CAST(quantile_cont(daily_amount, 0.5) AS DOUBLE) AS median_daily_amount FROM totals GROUP BY 1, 2
)"""

SCENARIO_DAILY_TOTALS = f"""
WITH {_TOTALS}
SELECT * FROM totals
"""

SCENARIO_TRIAL_MEDIANS = f"""
WITH {_TOTALS}
SELECT * FROM medians
"""

SCENARIO_QUARTILES_FROM_DRAWS = f"""
WITH {_TOTALS}
SELECT preset, COUNT(*) AS trials,
       quantile_cont(median_daily_amount, 0.25) AS p25,
       quantile_cont(median_daily_amount, 0.5) AS median,
       quantile_cont(median_daily_amount, 0.75) AS p75
FROM medians GROUP BY 1
"""

SCENARIO_BOX_STATS = f"""
WITH {_TOTALS},
q AS (
  SELECT preset, COUNT(*) AS n,
         quantile_cont(median_daily_amount, 0.25) AS q1,
         quantile_cont(median_daily_amount, 0.5) AS median,
         quantile_cont(median_daily_amount, 0.75) AS q3
  FROM medians GROUP BY 1
)
SELECT q.preset, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       MIN(CASE WHEN m.median_daily_amount >= q.q1 - 1.5 * (q.q3 - q.q1) THEN m.median_daily_amount END) AS whisker_low,
       MAX(CASE WHEN m.median_daily_amount <= q.q3 + 1.5 * (q.q3 - q.q1) THEN m.median_daily_amount END) AS whisker_high,
       COUNT(CASE WHEN m.median_daily_amount < q.q1 - 1.5 * (q.q3 - q.q1)
                    OR m.median_daily_amount > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS outliers,
       q.median - 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_low,
       q.median + 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_high
FROM q JOIN medians m ON m.preset = q.preset
GROUP BY q.preset, q.q1, q.median, q.q3, q.n
"""

SCENARIO_TRIAL_BREAKDOWN = f"""
WITH {_ENTRANTS},
last AS (SELECT preset, MAX(trial) AS trial FROM scenario_draws GROUP BY 1),
slots AS (SELECT d.preset, d.trial, d.slot FROM scenario_draws d JOIN last USING (preset, trial))
SELECT s.preset, s.slot AS id, CAST(g.range AS BIGINT) AS day_of_year, CAST(COALESCE(SUM(e.daily_amount), 0) AS DOUBLE) AS daily_amount
FROM slots s CROSS JOIN range(1, 366) g
LEFT JOIN entrants e ON e.preset = s.preset AND e.trial = s.trial AND e.slot = s.slot AND e.day_of_year = g.range
GROUP BY 1, 2, 3
"""
