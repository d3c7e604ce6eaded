-- Daily new confirmed cases per 100,000 residents of each country.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  WHERE country_region IS NOT NULL GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total
  ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new_confirmed FROM c),
p AS (SELECT country_region, sum(population) AS population FROM place_populations GROUP BY 1)
SELECT n.country_region, obs_date, CAST(new_confirmed AS BIGINT) AS new_confirmed, CAST(population AS BIGINT) AS population,
  CASE WHEN population <> 0 THEN new_confirmed * 100000.0 / population END AS per100k
FROM n LEFT JOIN p ON n.country_region = p.country_region
