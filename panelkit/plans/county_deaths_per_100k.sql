-- Deaths per 100,000 residents per county on 2021-05-02 (population above 0, known cell).
SELECT uid, province_state, admin2, CAST(d_2021_05_02 AS BIGINT) AS deaths, population,
       CAST(d_2021_05_02 AS DOUBLE) * 100000 / population AS rate
FROM deaths_us WHERE population > 0 AND d_2021_05_02 IS NOT NULL
