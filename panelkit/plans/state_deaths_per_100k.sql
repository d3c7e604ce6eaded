-- Deaths per 100,000 residents per state on 2021-05-02 over counties with known cell and population.
WITH s AS (
  SELECT province_state,
         CAST(sum(CASE WHEN d_2021_05_02 IS NOT NULL AND population IS NOT NULL THEN d_2021_05_02 END) AS BIGINT) AS deaths,
         CAST(sum(CASE WHEN d_2021_05_02 IS NOT NULL AND population IS NOT NULL THEN population END) AS BIGINT) AS population
  FROM deaths_us GROUP BY 1)
SELECT province_state, deaths, population, CAST(deaths AS DOUBLE) * 100000 / NULLIF(population, 0) AS rate FROM s
