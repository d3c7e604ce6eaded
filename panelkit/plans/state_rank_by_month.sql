-- Rank of every state by monthly new deaths, ties sharing a rank.
WITH t AS (
  SELECT province_state, obs_date AS month_end, sum(v) AS total
  FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
i AS (SELECT province_state, month_end, CAST(CASE WHEN month_end = DATE '2020-01-31' THEN total
        ELSE total - lag(total) OVER (PARTITION BY province_state ORDER BY month_end) END AS BIGINT) AS new_deaths FROM t)
SELECT month_end, province_state, new_deaths,
       CAST(rank() OVER (PARTITION BY month_end ORDER BY new_deaths DESC) AS INTEGER) AS rank
FROM i WHERE new_deaths IS NOT NULL
