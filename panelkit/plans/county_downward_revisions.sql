-- Days on which a county's cumulative confirmed or death cell fell below the previous day's.
SELECT 'confirmed' AS measure, uid, obs_date, previous, v AS value, previous - v AS drop FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))))
WHERE prev_date = obs_date - 1 AND v < previous
UNION ALL
SELECT 'deaths' AS measure, uid, obs_date, previous, v AS value, previous - v AS drop FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, uid, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, uid, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))))
WHERE prev_date = obs_date - 1 AND v < previous
