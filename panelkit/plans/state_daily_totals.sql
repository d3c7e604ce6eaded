-- Confirmed and deaths per state and day; NULL for a panel without the state.
WITH c AS (SELECT province_state, obs_date, CAST(sum(v) AS BIGINT) AS confirmed FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1, 2),
     d AS (SELECT province_state, obs_date, CAST(sum(v) AS BIGINT) AS deaths FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1, 2)
SELECT coalesce(c.province_state, d.province_state) AS province_state, coalesce(c.obs_date, d.obs_date) AS obs_date,
       c.confirmed, d.deaths
FROM c FULL JOIN d ON c.province_state = d.province_state AND c.obs_date = d.obs_date
