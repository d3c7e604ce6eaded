-- Observation log lines per validation outcome, with and without repeats.
WITH o AS (
  SELECT *, CASE WHEN observation_date IS NULL OR trim(observation_date) = '' THEN 'missing_date'
                 WHEN regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL THEN 'valid' ELSE 'invalid_date' END AS outcome
  FROM daily_reports)
SELECT outcome, count(*) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM o o2 WHERE o2.outcome = o.outcome)) AS distinct_lines
FROM o GROUP BY outcome
