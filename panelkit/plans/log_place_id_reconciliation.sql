-- The US county that each place name of the log stands for.
WITH p AS (SELECT province_state, count(DISTINCT sno) AS lines FROM daily_reports
  WHERE regexp_replace(country_region, '^\s+|\s+$', '', 'g') = 'US' AND province_state IS NOT NULL GROUP BY 1),
w AS (SELECT lower(regexp_replace(x.province_state, '^\s+|\s+$', '', 'g')) AS name, c.uid
  FROM us_place_crosswalk x JOIN confirmed_us c ON x.uid = c.uid OR (x.uid IS NULL AND x.fips = c.fips)),
n AS (SELECT name, count(DISTINCT uid) AS candidates, min(uid) AS uid FROM w GROUP BY 1)
SELECT province_state, CASE WHEN candidates = 1 THEN uid END AS uid,
  CASE WHEN candidates = 1 THEN 'matched' WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
  coalesce(candidates, 0) AS candidates, lines
FROM p LEFT JOIN n ON lower(regexp_replace(province_state, '^\s+|\s+$', '', 'g')) = name
