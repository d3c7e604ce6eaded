-- Cumulative confirmed per region and day over member countries; every region and day listed.
WITH t AS (SELECT country_region, obs_date, sum(v) AS total FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1, 2),
tagged AS (SELECT rr.region, t.* FROM t JOIN (SELECT DISTINCT region FROM (VALUES ('Asia', 'China'), ('Asia', 'India'), ('Asia', 'Indonesia'), ('Asia', 'Japan'), ('Asia', 'Nepal'), ('Asia', 'Malaysia'), ('Asia', 'Russia'), ('Asia', 'Syria'), ('Asia', 'Singapore'), ('Asia', 'Thailand'), ('Asia', 'Taiwan'), ('Asia', 'Vietnam'), ('Asia', 'Uzbekistan'), ('Middle East', 'Afghanistan'), ('Middle East', 'Armenia'), ('Middle East', 'Iran'), ('Middle East', 'Iraq'), ('Middle East', 'Jordan'), ('Middle East', 'Kazakhstan'), ('Middle East', 'Lebanon'), ('Middle East', 'Pakistan'), ('Middle East', 'Saudi Arabia'), ('Europe', 'Albania'), ('Europe', 'Spain'), ('Europe', 'Austria'), ('Europe', 'Belgium'), ('Europe', 'Sweden'), ('Europe', 'Croatia'), ('Europe', 'Czechia'), ('Europe', 'Denmark'), ('Europe', 'Estonia'), ('Europe', 'Finland'), ('Europe', 'France'), ('Europe', 'Germany'), ('Europe', 'Greece'), ('Europe', 'Hungary'), ('Europe', 'Iceland'), ('Europe', 'Ireland'), ('Europe', 'Italy'), ('Europe', 'Lithuania'), ('Europe', 'Netherlands'), ('Europe', 'Romania'), ('Europe', 'Portugal'), ('Europe', 'Poland'), ('Europe', 'United Kingdom'), ('Europe', 'Ukraine'), ('Africa', 'Algeria'), ('Africa', 'Botswana'), ('Africa', 'Cameroon'), ('Africa', 'Cape Verde'), ('Africa', 'Chad'), ('Africa', 'Comoros'), ('Africa', 'Congo'), ('Africa', 'Djibouti'), ('Africa', 'Egypt'), ('Africa', 'Ethiopia'), ('Africa', 'Gambia'), ('Africa', 'Kenya'), ('Africa', 'Guinea'), ('Africa', 'Liberia'), ('Africa', 'Libya'), ('Africa', 'Lesotho'), ('Africa', 'Madagascar'), ('Africa', 'Malawi'), ('Africa', 'Mali'), ('Africa', 'Morocco'), ('Africa', 'Namibia'), ('Africa', 'Niger'), ('Africa', 'Nigeria'), ('Africa', 'Rwanda'), ('Africa', 'Senegal'), ('Africa', 'Somalia'), ('Africa', 'South Africa'), ('Africa', 'Tanzania'), ('Africa', 'Tunisia'), ('Africa', 'Uganda'), ('Africa', 'Zambia'), ('Africa', 'Zimbabwe'), ('North America', 'Canada'), ('North America', 'America'), ('North America', 'Mexico'), ('North America', 'Belize'), ('North America', 'Bahamas'), ('North America', 'Barbados'), ('North America', 'Bermuda'), ('North America', 'Virgin'), ('North America', 'Cayman'), ('North America', 'Costa Rica'), ('North America', 'Cuba'), ('North America', 'Dominican Republic'), ('North America', 'El Salvador'), ('North America', 'Guadeloupe'), ('North America', 'Guatemala'), ('North America', 'Haiti'), ('North America', 'Honduras'), ('North America', 'Jamaica'), ('North America', 'Nicaragua'), ('North America', 'Panama'), ('North America', 'Puerto'), ('North America', 'Saint'), ('South America', 'Brazil'), ('South America', 'Argentina'), ('South America', 'Bolivia'), ('South America', 'Chile'), ('South America', 'Columbia'), ('South America', 'Ecuador'), ('South America', 'French Guiana'), ('South America', 'Guyana'), ('South America', 'Paraguay'), ('South America', 'Peru'), ('South America', 'Suriname'), ('South America', 'Uruguay'), ('South America', 'Venezuela')) t(region, name)) rr ON t.country_region IN (SELECT name FROM (VALUES ('Asia', 'China'), ('Asia', 'India'), ('Asia', 'Indonesia'), ('Asia', 'Japan'), ('Asia', 'Nepal'), ('Asia', 'Malaysia'), ('Asia', 'Russia'), ('Asia', 'Syria'), ('Asia', 'Singapore'), ('Asia', 'Thailand'), ('Asia', 'Taiwan'), ('Asia', 'Vietnam'), ('Asia', 'Uzbekistan'), ('Middle East', 'Afghanistan'), ('Middle East', 'Armenia'), ('Middle East', 'Iran'), ('Middle East', 'Iraq'), ('Middle East', 'Jordan'), ('Middle East', 'Kazakhstan'), ('Middle East', 'Lebanon'), ('Middle East', 'Pakistan'), ('Middle East', 'Saudi Arabia'), ('Europe', 'Albania'), ('Europe', 'Spain'), ('Europe', 'Austria'), ('Europe', 'Belgium'), ('Europe', 'Sweden'), ('Europe', 'Croatia'), ('Europe', 'Czechia'), ('Europe', 'Denmark'), ('Europe', 'Estonia'), ('Europe', 'Finland'), ('Europe', 'France'), ('Europe', 'Germany'), ('Europe', 'Greece'), ('Europe', 'Hungary'), ('Europe', 'Iceland'), ('Europe', 'Ireland'), ('Europe', 'Italy'), ('Europe', 'Lithuania'), ('Europe', 'Netherlands'), ('Europe', 'Romania'), ('Europe', 'Portugal'), ('Europe', 'Poland'), ('Europe', 'United Kingdom'), ('Europe', 'Ukraine'), ('Africa', 'Algeria'), ('Africa', 'Botswana'), ('Africa', 'Cameroon'), ('Africa', 'Cape Verde'), ('Africa', 'Chad'), ('Africa', 'Comoros'), ('Africa', 'Congo'), ('Africa', 'Djibouti'), ('Africa', 'Egypt'), ('Africa', 'Ethiopia'), ('Africa', 'Gambia'), ('Africa', 'Kenya'), ('Africa', 'Guinea'), ('Africa', 'Liberia'), ('Africa', 'Libya'), ('Africa', 'Lesotho'), ('Africa', 'Madagascar'), ('Africa', 'Malawi'), ('Africa', 'Mali'), ('Africa', 'Morocco'), ('Africa', 'Namibia'), ('Africa', 'Niger'), ('Africa', 'Nigeria'), ('Africa', 'Rwanda'), ('Africa', 'Senegal'), ('Africa', 'Somalia'), ('Africa', 'South Africa'), ('Africa', 'Tanzania'), ('Africa', 'Tunisia'), ('Africa', 'Uganda'), ('Africa', 'Zambia'), ('Africa', 'Zimbabwe'), ('North America', 'Canada'), ('North America', 'America'), ('North America', 'Mexico'), ('North America', 'Belize'), ('North America', 'Bahamas'), ('North America', 'Barbados'), ('North America', 'Bermuda'), ('North America', 'Virgin'), ('North America', 'Cayman'), ('North America', 'Costa Rica'), ('North America', 'Cuba'), ('North America', 'Dominican Republic'), ('North America', 'El Salvador'), ('North America', 'Guadeloupe'), ('North America', 'Guatemala'), ('North America', 'Haiti'), ('North America', 'Honduras'), ('North America', 'Jamaica'), ('North America', 'Nicaragua'), ('North America', 'Panama'), ('North America', 'Puerto'), ('North America', 'Saint'), ('South America', 'Brazil'), ('South America', 'Argentina'), ('South America', 'Bolivia'), ('South America', 'Chile'), ('South America', 'Columbia'), ('South America', 'Ecuador'), ('South America', 'French Guiana'), ('South America', 'Guyana'), ('South America', 'Paraguay'), ('South America', 'Peru'), ('South America', 'Suriname'), ('South America', 'Uruguay'), ('South America', 'Venezuela')) t(region, name) WHERE t.region = rr.region) OR (rr.region = 'Middle East' AND starts_with(t.country_region, 'Emirates'))),
agg AS (SELECT region, obs_date, CAST(sum(total) AS BIGINT) AS confirmed, count(*) AS countries FROM tagged GROUP BY 1, 2),
days AS (SELECT DISTINCT obs_date FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))),
grid AS (SELECT region, obs_date FROM (VALUES ('Asia'), ('Middle East'), ('Europe'), ('Africa'), ('North America'), ('South America')) g(region) CROSS JOIN days)
SELECT grid.region, grid.obs_date, agg.confirmed, CAST(coalesce(agg.countries, 0) AS BIGINT) AS countries
FROM grid LEFT JOIN agg ON grid.region = agg.region AND grid.obs_date = agg.obs_date
