-- Deaths / confirmed and recovered / confirmed on 2021-05-02, countries in all three world panels.
WITH c AS (SELECT country_region, sum(d_2021_05_02) AS t FROM confirmed_global WHERE country_region IS NOT NULL GROUP BY 1),
     d AS (SELECT country_region, sum(d_2021_05_02) AS t FROM deaths_global WHERE country_region IS NOT NULL GROUP BY 1),
     r AS (SELECT country_region, sum(d_2021_05_02) AS t FROM recovered_global WHERE country_region IS NOT NULL GROUP BY 1)
SELECT c.country_region, CAST(d.t AS DOUBLE) / NULLIF(c.t, 0) AS fatality, CAST(r.t AS DOUBLE) / NULLIF(c.t, 0) AS recovery
FROM c JOIN d ON c.country_region = d.country_region JOIN r ON c.country_region = r.country_region
