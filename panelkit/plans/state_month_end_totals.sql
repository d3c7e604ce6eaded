-- Total of each US panel per state at the 16 month ends.
SELECT 'confirmed' AS measure, province_state, obs_date AS month_end, CAST(sum(v) AS BIGINT) AS total
FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 2, 3
UNION ALL
SELECT 'deaths', province_state, obs_date, CAST(sum(v) AS BIGINT)
FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 2, 3
