-- Total of each world panel per country name on 2021-05-02; NULL names form one group.
SELECT 'confirmed' AS measure, country_region AS Country, CAST(sum(d_2021_05_02) AS BIGINT) AS Total FROM confirmed_global GROUP BY 2
UNION ALL
SELECT 'deaths', country_region, CAST(sum(d_2021_05_02) AS BIGINT) FROM deaths_global GROUP BY 2
UNION ALL
SELECT 'recovered', country_region, CAST(sum(d_2021_05_02) AS BIGINT) FROM recovered_global GROUP BY 2
