-- World panel rows occurring more than once, with their number of copies.
SELECT 'confirmed' AS measure, province_state, country_region, copies FROM (SELECT *, count(*) AS copies FROM confirmed_global GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'deaths' AS measure, province_state, country_region, copies FROM (SELECT *, count(*) AS copies FROM deaths_global GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'recovered' AS measure, province_state, country_region, copies FROM (SELECT *, count(*) AS copies FROM recovered_global GROUP BY ALL HAVING count(*) > 1)
