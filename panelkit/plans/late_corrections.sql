-- Reports with two or more distinct lines: first and current confirmed.
WITH v AS (
  SELECT DISTINCT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date, coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update, sno, confirmed,
         observation_date, deaths, recovered, last_update AS last_update_text
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state, obs_date
                               ORDER BY (last_update IS NOT NULL) DESC, last_update DESC, sno DESC) AS hi,
            row_number() OVER (PARTITION BY country_region, province_state, obs_date
                               ORDER BY (last_update IS NOT NULL), last_update, sno) AS lo,
            count(*) OVER (PARTITION BY country_region, province_state, obs_date) AS versions
  FROM v)
SELECT a.country_region, a.province_state, a.obs_date, a.versions, b.confirmed AS first_confirmed, a.confirmed AS current_confirmed
FROM r a JOIN r b ON a.country_region IS NOT DISTINCT FROM b.country_region AND a.province_state IS NOT DISTINCT FROM b.province_state
  AND a.obs_date = b.obs_date AND a.hi = 1 AND b.lo = 1
WHERE a.versions >= 2
