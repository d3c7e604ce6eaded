-- Daily country confirmed totals of the log's current versions against the confirmed world panel.
WITH v AS (
  SELECT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date, coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update, sno, confirmed, deaths, recovered
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state, obs_date
                               ORDER BY (last_update IS NOT NULL) DESC, last_update DESC, sno DESC) AS k
  FROM v),
cur AS (SELECT country_region, province_state, obs_date, last_update, sno, confirmed, deaths, recovered FROM r WHERE k = 1),
l AS (SELECT country_region, obs_date, sum(confirmed) AS log_confirmed FROM cur GROUP BY 1, 2),
p AS (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(sum(v) AS BIGINT) AS panel_confirmed
      FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL)
           UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))
      GROUP BY 1, 2)
SELECT l.country_region, l.obs_date, l.log_confirmed, p.panel_confirmed, l.log_confirmed - p.panel_confirmed AS diff
FROM l JOIN p ON l.country_region = p.country_region AND l.obs_date = p.obs_date
