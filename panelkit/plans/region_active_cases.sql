-- Active cases on 2021-05-02 summed over each region's member countries; every region listed.
WITH c AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM confirmed_global WHERE country_region IS NOT NULL GROUP BY 1),
     d AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM deaths_global WHERE country_region IS NOT NULL GROUP BY 1),
     r AS (SELECT country_region, CAST(sum(d_2021_05_02) AS BIGINT) AS t FROM recovered_global WHERE country_region IS NOT NULL GROUP BY 1),
     a AS (SELECT c.country_region AS country, c.t - d.t - r.t AS infected
           FROM c JOIN d ON c.country_region = d.country_region JOIN r ON c.country_region = r.country_region),
     m AS (SELECT * FROM (VALUES ('Asia', 'China'), ('Asia', 'India'), ('Asia', 'Indonesia'), ('Asia', 'Japan'), ('Asia', 'Nepal'), ('Asia', 'Malaysia'), ('Asia', 'Russia'), ('Asia', 'Syria'), ('Asia', 'Singapore'), ('Asia', 'Thailand'), ('Asia', 'Taiwan'), ('Asia', 'Vietnam'), ('Asia', 'Uzbekistan'), ('Middle East', 'Afghanistan'), ('Middle East', 'Armenia'), ('Middle East', 'Iran'), ('Middle East', 'Iraq'), ('Middle East', 'Jordan'), ('Middle East', 'Kazakhstan'), ('Middle East', 'Lebanon'), ('Middle East', 'Pakistan'), ('Middle East', 'Saudi Arabia'), ('Europe', 'Albania'), ('Europe', 'Spain'), ('Europe', 'Austria'), ('Europe', 'Belgium'), ('Europe', 'Sweden'), ('Europe', 'Croatia'), ('Europe', 'Czechia'), ('Europe', 'Denmark'), ('Europe', 'Estonia'), ('Europe', 'Finland'), ('Europe', 'France'), ('Europe', 'Germany'), ('Europe', 'Greece'), ('Europe', 'Hungary'), ('Europe', 'Iceland'), ('Europe', 'Ireland'), ('Europe', 'Italy'), ('Europe', 'Lithuania'), ('Europe', 'Netherlands'), ('Europe', 'Romania'), ('Europe', 'Portugal'), ('Europe', 'Poland'), ('Europe', 'United Kingdom'), ('Europe', 'Ukraine'), ('Africa', 'Algeria'), ('Africa', 'Botswana'), ('Africa', 'Cameroon'), ('Africa', 'Cape Verde'), ('Africa', 'Chad'), ('Africa', 'Comoros'), ('Africa', 'Congo'), ('Africa', 'Djibouti'), ('Africa', 'Egypt'), ('Africa', 'Ethiopia'), ('Africa', 'Gambia'), ('Africa', 'Kenya'), ('Africa', 'Guinea'), ('Africa', 'Liberia'), ('Africa', 'Libya'), ('Africa', 'Lesotho'), ('Africa', 'Madagascar'), ('Africa', 'Malawi'), ('Africa', 'Mali'), ('Africa', 'Morocco'), ('Africa', 'Namibia'), ('Africa', 'Niger'), ('Africa', 'Nigeria'), ('Africa', 'Rwanda'), ('Africa', 'Senegal'), ('Africa', 'Somalia'), ('Africa', 'South Africa'), ('Africa', 'Tanzania'), ('Africa', 'Tunisia'), ('Africa', 'Uganda'), ('Africa', 'Zambia'), ('Africa', 'Zimbabwe'), ('North America', 'Canada'), ('North America', 'America'), ('North America', 'Mexico'), ('North America', 'Belize'), ('North America', 'Bahamas'), ('North America', 'Barbados'), ('North America', 'Bermuda'), ('North America', 'Virgin'), ('North America', 'Cayman'), ('North America', 'Costa Rica'), ('North America', 'Cuba'), ('North America', 'Dominican Republic'), ('North America', 'El Salvador'), ('North America', 'Guadeloupe'), ('North America', 'Guatemala'), ('North America', 'Haiti'), ('North America', 'Honduras'), ('North America', 'Jamaica'), ('North America', 'Nicaragua'), ('North America', 'Panama'), ('North America', 'Puerto'), ('North America', 'Saint'), ('South America', 'Brazil'), ('South America', 'Argentina'), ('South America', 'Bolivia'), ('South America', 'Chile'), ('South America', 'Columbia'), ('South America', 'Ecuador'), ('South America', 'French Guiana'), ('South America', 'Guyana'), ('South America', 'Paraguay'), ('South America', 'Peru'), ('South America', 'Suriname'), ('South America', 'Uruguay'), ('South America', 'Venezuela')) t(region, name)),
     tagged AS (SELECT DISTINCT g.region, a.country, a.infected FROM a JOIN (SELECT DISTINCT region FROM m) g
                ON a.country IN (SELECT name FROM m WHERE m.region = g.region)
                OR (g.region = 'Middle East' AND starts_with(a.country, 'Emirates'))),
     agg AS (SELECT region, CAST(sum(infected) AS BIGINT) AS Infected, count(*) AS countries FROM tagged GROUP BY 1)
SELECT g.region, agg.Infected, CAST(coalesce(agg.countries, 0) AS BIGINT) AS countries
FROM (VALUES ('Asia'), ('Middle East'), ('Europe'), ('Africa'), ('North America'), ('South America')) g(region) LEFT JOIN agg ON g.region = agg.region
ORDER BY Infected DESC NULLS LAST, region
