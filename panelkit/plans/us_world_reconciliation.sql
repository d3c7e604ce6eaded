-- US total per day from county rows against the world panel's US rows.
WITH a AS (SELECT obs_date, CAST(sum(v) AS BIGINT) AS t FROM (SELECT uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1),
b AS (SELECT obs_date, CAST(sum(v) AS BIGINT) AS t FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region = 'US') UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1)
SELECT a.obs_date, a.t AS county_total, b.t AS world_total, a.t - b.t AS diff
FROM a LEFT JOIN b ON a.obs_date = b.obs_date
