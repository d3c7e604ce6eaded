-- Daily new confirmed cases and deaths per county present in both US panels.
WITH c AS (SELECT uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))),
     d AS (SELECT uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))),
     cn AS (SELECT uid, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN v
              ELSE v - lag(v) OVER (PARTITION BY uid ORDER BY obs_date) END AS n FROM c),
     dn AS (SELECT uid, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN v
              ELSE v - lag(v) OVER (PARTITION BY uid ORDER BY obs_date) END AS n FROM d)
SELECT cn.uid, cn.obs_date, CAST(cn.n AS BIGINT) AS new_confirmed, CAST(dn.n AS BIGINT) AS new_deaths
FROM cn JOIN dn ON cn.uid = dn.uid AND cn.obs_date = dn.obs_date
