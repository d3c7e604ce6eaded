-- The five counties with the highest cumulative confirmed count on 2021-05-02 in each state.
WITH r AS (
  SELECT province_state, CAST(row_number() OVER (PARTITION BY province_state ORDER BY d_2021_05_02 DESC, uid) AS INTEGER) AS rank,
         uid, admin2, CAST(d_2021_05_02 AS BIGINT) AS confirmed
  FROM confirmed_us WHERE d_2021_05_02 IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
