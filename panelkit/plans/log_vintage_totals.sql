-- What the log said of a country and day at that midnight, one and two weeks later, and in the end.
WITH v AS (
  SELECT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date, sno, confirmed,
    coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS t
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')),
m AS (SELECT v.*, n, row_number() OVER (PARTITION BY country_region, province_state, obs_date, n ORDER BY t DESC, sno DESC) AS k
  FROM v, (VALUES (0), (7), (14), (100000)) AS moments(n)
  WHERE obs_date IS NOT NULL AND t IS NOT NULL AND t < obs_date + n + 1)
SELECT country_region, obs_date, sum(confirmed) FILTER (n = 0) AS day0, sum(confirmed) FILTER (n = 7) AS day7,
  sum(confirmed) FILTER (n = 14) AS day14, sum(confirmed) FILTER (n = 100000) AS latest
FROM m WHERE k = 1 AND country_region IS NOT NULL GROUP BY 1, 2
