-- New cases of a state in the two weeks before and from each date on which it reopened something.
WITH t AS (SELECT province_state, obs_date, sum(v) AS total FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1, 2),
o AS (SELECT province_state, start_date, count(*) AS orders FROM state_policies
  WHERE action = 'reopen' AND province_state IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2),
n AS (SELECT o.*, CAST(b.total - a.total AS BIGINT) AS new_before, CAST(c.total - b.total AS BIGINT) AS new_after FROM o
  LEFT JOIN t a ON a.province_state = o.province_state AND a.obs_date = o.start_date - 15
  LEFT JOIN t b ON b.province_state = o.province_state AND b.obs_date = o.start_date - 1
  LEFT JOIN t c ON c.province_state = o.province_state AND c.obs_date = o.start_date + 13)
SELECT *, CASE WHEN new_before > 0 THEN new_after / new_before - 1 END AS change FROM n
