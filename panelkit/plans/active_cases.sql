-- Active cases per country on 2021-05-02, countries present in all three world panels.
WITH c AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM confirmed_global WHERE country_region IS NOT NULL GROUP BY 1),
     d AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM deaths_global WHERE country_region IS NOT NULL GROUP BY 1),
     r AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM recovered_global WHERE country_region IS NOT NULL GROUP BY 1)
SELECT c.country_region AS Country, c.t - d.t - r.t AS Infected
FROM c JOIN d ON c.country_region = d.country_region JOIN r ON c.country_region = r.country_region
ORDER BY Infected DESC NULLS LAST, Country
