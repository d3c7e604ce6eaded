-- Both US panels as one long table of county, day, confirmed and deaths.
WITH c AS (SELECT uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))),
     d AS (SELECT uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
SELECT c.uid, cu.province_state, cu.admin2, c.obs_date, c.v AS confirmed, d.v AS deaths, CAST(du.population AS BIGINT) AS population
FROM c JOIN d ON c.uid = d.uid AND c.obs_date = d.obs_date
JOIN confirmed_us cu ON cu.uid = c.uid JOIN deaths_us du ON du.uid = c.uid
