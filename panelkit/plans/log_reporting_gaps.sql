-- Runs of missing days inside each place's reporting span.
WITH d AS (
  SELECT DISTINCT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL AND province_state IS NOT NULL),
s AS (SELECT *, lag(obs_date) OVER (PARTITION BY country_region, province_state ORDER BY obs_date) AS prev FROM d)
SELECT country_region, province_state, CAST(prev + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(obs_date - prev - 1 AS INTEGER) AS days
FROM s WHERE obs_date - prev > 1
