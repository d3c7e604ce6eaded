-- The twenty counties with the most new cases per 100,000 residents from 2021-04-18 to 2021-05-02.
WITH e AS (
  SELECT c.uid, c.province_state, c.admin2, CAST(c.d_2021_05_02 AS BIGINT) - c.d_2021_04_18 AS new14,
         CAST(CAST(c.d_2021_05_02 AS BIGINT) - c.d_2021_04_18 AS DOUBLE) * 100000 / d.population AS per100k
  FROM confirmed_us c JOIN deaths_us d ON c.uid = d.uid
  WHERE d.population > 0 AND c.d_2021_04_18 IS NOT NULL AND c.d_2021_05_02 IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY per100k DESC, uid) AS INTEGER) AS rank, uid, province_state, admin2, new14, per100k
FROM e ORDER BY per100k DESC, uid LIMIT 20
