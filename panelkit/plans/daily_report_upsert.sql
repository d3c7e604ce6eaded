-- Current version of every report: latest readable last_update, then larger sno.
WITH v AS (
  SELECT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date, coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update, sno, confirmed, deaths, recovered
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state, obs_date
                               ORDER BY (last_update IS NOT NULL) DESC, last_update DESC, sno DESC) AS k
  FROM v),
cur AS (SELECT country_region, province_state, obs_date, last_update, sno, confirmed, deaths, recovered FROM r WHERE k = 1)
SELECT * FROM cur
