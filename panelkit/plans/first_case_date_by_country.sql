-- First day each country's confirmed total is above zero.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
f AS (SELECT country_region, min(CASE WHEN total > 0 THEN obs_date END) AS first_case_date FROM c GROUP BY 1)
SELECT country_region, first_case_date, CAST(DATE '2021-05-02' - first_case_date AS INTEGER) AS days_to_asof FROM f
