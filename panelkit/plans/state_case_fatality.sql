-- Cumulative deaths / confirmed per state on 2021-05-02, states in both US panels.
WITH c AS (SELECT province_state, CAST(sum(d_2021_05_02) AS BIGINT) AS confirmed FROM confirmed_us GROUP BY 1),
     d AS (SELECT province_state, CAST(sum(d_2021_05_02) AS BIGINT) AS deaths FROM deaths_us GROUP BY 1)
SELECT c.province_state, c.confirmed, d.deaths, CAST(d.deaths AS DOUBLE) / NULLIF(c.confirmed, 0) AS fatality
FROM c JOIN d ON c.province_state = d.province_state
