-- Every day of each place's known span; missing days interpolated on a straight line.
WITH v AS (
  SELECT country_region, province_state, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS obs_date, coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update, sno, confirmed, deaths, recovered
  FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, province_state, obs_date
                               ORDER BY (last_update IS NOT NULL) DESC, last_update DESC, sno DESC) AS k
  FROM v),
cur AS (SELECT country_region, province_state, obs_date, last_update, sno, confirmed, deaths, recovered FROM r WHERE k = 1),
k AS (SELECT country_region, province_state, obs_date, confirmed FROM cur WHERE province_state IS NOT NULL AND confirmed IS NOT NULL),
s AS (SELECT country_region, province_state, min(obs_date) AS lo, max(obs_date) AS hi FROM k GROUP BY 1, 2),
g AS (SELECT country_region, province_state, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM s),
j AS (SELECT g.country_region, g.province_state, g.obs_date, k.confirmed FROM g LEFT JOIN k
      ON g.country_region IS NOT DISTINCT FROM k.country_region AND g.province_state = k.province_state AND g.obs_date = k.obs_date),
b AS (SELECT j.*,
        (SELECT max(k2.obs_date) FROM k k2 WHERE k2.country_region IS NOT DISTINCT FROM j.country_region
           AND k2.province_state = j.province_state AND k2.obs_date <= j.obs_date) AS d0,
        (SELECT min(k2.obs_date) FROM k k2 WHERE k2.country_region IS NOT DISTINCT FROM j.country_region
           AND k2.province_state = j.province_state AND k2.obs_date >= j.obs_date) AS d1
      FROM j),
vv AS (SELECT b.*, k0.confirmed AS v0, k1.confirmed AS v1 FROM b
      JOIN k k0 ON k0.country_region IS NOT DISTINCT FROM b.country_region AND k0.province_state = b.province_state AND k0.obs_date = b.d0
      JOIN k k1 ON k1.country_region IS NOT DISTINCT FROM b.country_region AND k1.province_state = b.province_state AND k1.obs_date = b.d1)
SELECT country_region, province_state, obs_date,
  CASE WHEN confirmed IS NOT NULL THEN confirmed ELSE v0 + (v1 - v0) * (obs_date - d0) / (d1 - d0) END AS confirmed,
  confirmed IS NULL AS filled
FROM vv
