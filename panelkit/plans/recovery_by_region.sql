-- Every regional slice of the monthly recovery balance, tagged with its region.
WITH b AS (
WITH c AS (
  SELECT country_region,
    sum(d_2020_01_31) AS m01, sum(d_2020_02_29) AS m02, sum(d_2020_03_31) AS m03, sum(d_2020_04_30) AS m04,
    sum(d_2020_05_31) AS m05, sum(d_2020_06_30) AS m06, sum(d_2020_07_31) AS m07, sum(d_2020_08_31) AS m08,
    sum(d_2020_09_30) AS m09, sum(d_2020_10_31) AS m10, sum(d_2020_11_30) AS m11, sum(d_2020_12_31) AS m12,
    sum(d_2021_01_31) AS m13, sum(d_2021_02_28) AS m14, sum(d_2021_03_31) AS m15, sum(d_2021_04_30) AS m16
  FROM confirmed_global WHERE country_region IS NOT NULL GROUP BY 1),
r AS (
  SELECT country_region,
    sum(d_2020_01_31) AS m01, sum(d_2020_02_29) AS m02, sum(d_2020_03_31) AS m03, sum(d_2020_04_30) AS m04,
    sum(d_2020_05_31) AS m05, sum(d_2020_06_30) AS m06, sum(d_2020_07_31) AS m07, sum(d_2020_08_31) AS m08,
    sum(d_2020_09_30) AS m09, sum(d_2020_10_31) AS m10, sum(d_2020_11_30) AS m11, sum(d_2020_12_31) AS m12,
    sum(d_2021_01_31) AS m13, sum(d_2021_02_28) AS m14, sum(d_2021_03_31) AS m15, sum(d_2021_04_30) AS m16
  FROM recovered_global WHERE country_region IS NOT NULL GROUP BY 1),
n AS (
  SELECT c.country_region,
    CAST(c.m01 - r.m01 AS BIGINT) AS Jan20_rc,
    CAST((c.m02 - c.m01) - (r.m02 - r.m01) AS BIGINT) AS Feb20_rc,
    CAST((c.m03 - c.m02) - (r.m03 - r.m02) AS BIGINT) AS Mar20_rc,
    CAST((c.m04 - c.m03) - (r.m04 - r.m03) AS BIGINT) AS Apr20_rc,
    CAST((c.m05 - c.m04) - (r.m05 - r.m04) AS BIGINT) AS May20_rc,
    CAST((c.m06 - c.m05) - (r.m06 - r.m05) AS BIGINT) AS Jun20_rc,
    CAST((c.m07 - c.m06) - (r.m07 - r.m06) AS BIGINT) AS Jul20_rc,
    CAST((c.m08 - c.m07) - (r.m08 - r.m07) AS BIGINT) AS Aug20_rc,
    CAST((c.m09 - c.m08) - (r.m09 - r.m08) AS BIGINT) AS Sep20_rc,
    CAST((c.m10 - c.m09) - (r.m10 - r.m09) AS BIGINT) AS Oct20_rc,
    CAST((c.m11 - c.m10) - (r.m11 - r.m10) AS BIGINT) AS Nov20_rc,
    CAST((c.m12 - c.m11) - (r.m12 - r.m11) AS BIGINT) AS Dec20_rc,
    CAST((c.m13 - c.m12) - (r.m13 - r.m12) AS BIGINT) AS Jan21_rc,
    CAST((c.m14 - c.m13) - (r.m14 - r.m13) AS BIGINT) AS Feb21_rc,
    CAST((c.m15 - c.m14) - (r.m15 - r.m14) AS BIGINT) AS Mar21_rc,
    CAST((c.m16 - c.m15) - (r.m16 - r.m15) AS BIGINT) AS Apr21_rc
  FROM c JOIN r ON c.country_region = r.country_region)
SELECT *, Jan20_rc + Feb20_rc + Mar20_rc + Apr20_rc + May20_rc + Jun20_rc + Jul20_rc + Aug20_rc
        + Sep20_rc + Oct20_rc + Nov20_rc + Dec20_rc + Jan21_rc + Feb21_rc + Mar21_rc + Apr21_rc AS Progress_by_April
FROM n)
SELECT rr.region, b.* FROM b JOIN (SELECT DISTINCT region FROM (VALUES ('Asia', 'China'), ('Asia', 'India'), ('Asia', 'Indonesia'), ('Asia', 'Japan'), ('Asia', 'Nepal'), ('Asia', 'Malaysia'), ('Asia', 'Russia'), ('Asia', 'Syria'), ('Asia', 'Singapore'), ('Asia', 'Thailand'), ('Asia', 'Taiwan'), ('Asia', 'Vietnam'), ('Asia', 'Uzbekistan'), ('Middle East', 'Afghanistan'), ('Middle East', 'Armenia'), ('Middle East', 'Iran'), ('Middle East', 'Iraq'), ('Middle East', 'Jordan'), ('Middle East', 'Kazakhstan'), ('Middle East', 'Lebanon'), ('Middle East', 'Pakistan'), ('Middle East', 'Saudi Arabia'), ('Europe', 'Albania'), ('Europe', 'Spain'), ('Europe', 'Austria'), ('Europe', 'Belgium'), ('Europe', 'Sweden'), ('Europe', 'Croatia'), ('Europe', 'Czechia'), ('Europe', 'Denmark'), ('Europe', 'Estonia'), ('Europe', 'Finland'), ('Europe', 'France'), ('Europe', 'Germany'), ('Europe', 'Greece'), ('Europe', 'Hungary'), ('Europe', 'Iceland'), ('Europe', 'Ireland'), ('Europe', 'Italy'), ('Europe', 'Lithuania'), ('Europe', 'Netherlands'), ('Europe', 'Romania'), ('Europe', 'Portugal'), ('Europe', 'Poland'), ('Europe', 'United Kingdom'), ('Europe', 'Ukraine'), ('Africa', 'Algeria'), ('Africa', 'Botswana'), ('Africa', 'Cameroon'), ('Africa', 'Cape Verde'), ('Africa', 'Chad'), ('Africa', 'Comoros'), ('Africa', 'Congo'), ('Africa', 'Djibouti'), ('Africa', 'Egypt'), ('Africa', 'Ethiopia'), ('Africa', 'Gambia'), ('Africa', 'Kenya'), ('Africa', 'Guinea'), ('Africa', 'Liberia'), ('Africa', 'Libya'), ('Africa', 'Lesotho'), ('Africa', 'Madagascar'), ('Africa', 'Malawi'), ('Africa', 'Mali'), ('Africa', 'Morocco'), ('Africa', 'Namibia'), ('Africa', 'Niger'), ('Africa', 'Nigeria'), ('Africa', 'Rwanda'), ('Africa', 'Senegal'), ('Africa', 'Somalia'), ('Africa', 'South Africa'), ('Africa', 'Tanzania'), ('Africa', 'Tunisia'), ('Africa', 'Uganda'), ('Africa', 'Zambia'), ('Africa', 'Zimbabwe'), ('North America', 'Canada'), ('North America', 'America'), ('North America', 'Mexico'), ('North America', 'Belize'), ('North America', 'Bahamas'), ('North America', 'Barbados'), ('North America', 'Bermuda'), ('North America', 'Virgin'), ('North America', 'Cayman'), ('North America', 'Costa Rica'), ('North America', 'Cuba'), ('North America', 'Dominican Republic'), ('North America', 'El Salvador'), ('North America', 'Guadeloupe'), ('North America', 'Guatemala'), ('North America', 'Haiti'), ('North America', 'Honduras'), ('North America', 'Jamaica'), ('North America', 'Nicaragua'), ('North America', 'Panama'), ('North America', 'Puerto'), ('North America', 'Saint'), ('South America', 'Brazil'), ('South America', 'Argentina'), ('South America', 'Bolivia'), ('South America', 'Chile'), ('South America', 'Columbia'), ('South America', 'Ecuador'), ('South America', 'French Guiana'), ('South America', 'Guyana'), ('South America', 'Paraguay'), ('South America', 'Peru'), ('South America', 'Suriname'), ('South America', 'Uruguay'), ('South America', 'Venezuela')) t(region, name)) rr ON b.country_region IN (SELECT name FROM (VALUES ('Asia', 'China'), ('Asia', 'India'), ('Asia', 'Indonesia'), ('Asia', 'Japan'), ('Asia', 'Nepal'), ('Asia', 'Malaysia'), ('Asia', 'Russia'), ('Asia', 'Syria'), ('Asia', 'Singapore'), ('Asia', 'Thailand'), ('Asia', 'Taiwan'), ('Asia', 'Vietnam'), ('Asia', 'Uzbekistan'), ('Middle East', 'Afghanistan'), ('Middle East', 'Armenia'), ('Middle East', 'Iran'), ('Middle East', 'Iraq'), ('Middle East', 'Jordan'), ('Middle East', 'Kazakhstan'), ('Middle East', 'Lebanon'), ('Middle East', 'Pakistan'), ('Middle East', 'Saudi Arabia'), ('Europe', 'Albania'), ('Europe', 'Spain'), ('Europe', 'Austria'), ('Europe', 'Belgium'), ('Europe', 'Sweden'), ('Europe', 'Croatia'), ('Europe', 'Czechia'), ('Europe', 'Denmark'), ('Europe', 'Estonia'), ('Europe', 'Finland'), ('Europe', 'France'), ('Europe', 'Germany'), ('Europe', 'Greece'), ('Europe', 'Hungary'), ('Europe', 'Iceland'), ('Europe', 'Ireland'), ('Europe', 'Italy'), ('Europe', 'Lithuania'), ('Europe', 'Netherlands'), ('Europe', 'Romania'), ('Europe', 'Portugal'), ('Europe', 'Poland'), ('Europe', 'United Kingdom'), ('Europe', 'Ukraine'), ('Africa', 'Algeria'), ('Africa', 'Botswana'), ('Africa', 'Cameroon'), ('Africa', 'Cape Verde'), ('Africa', 'Chad'), ('Africa', 'Comoros'), ('Africa', 'Congo'), ('Africa', 'Djibouti'), ('Africa', 'Egypt'), ('Africa', 'Ethiopia'), ('Africa', 'Gambia'), ('Africa', 'Kenya'), ('Africa', 'Guinea'), ('Africa', 'Liberia'), ('Africa', 'Libya'), ('Africa', 'Lesotho'), ('Africa', 'Madagascar'), ('Africa', 'Malawi'), ('Africa', 'Mali'), ('Africa', 'Morocco'), ('Africa', 'Namibia'), ('Africa', 'Niger'), ('Africa', 'Nigeria'), ('Africa', 'Rwanda'), ('Africa', 'Senegal'), ('Africa', 'Somalia'), ('Africa', 'South Africa'), ('Africa', 'Tanzania'), ('Africa', 'Tunisia'), ('Africa', 'Uganda'), ('Africa', 'Zambia'), ('Africa', 'Zimbabwe'), ('North America', 'Canada'), ('North America', 'America'), ('North America', 'Mexico'), ('North America', 'Belize'), ('North America', 'Bahamas'), ('North America', 'Barbados'), ('North America', 'Bermuda'), ('North America', 'Virgin'), ('North America', 'Cayman'), ('North America', 'Costa Rica'), ('North America', 'Cuba'), ('North America', 'Dominican Republic'), ('North America', 'El Salvador'), ('North America', 'Guadeloupe'), ('North America', 'Guatemala'), ('North America', 'Haiti'), ('North America', 'Honduras'), ('North America', 'Jamaica'), ('North America', 'Nicaragua'), ('North America', 'Panama'), ('North America', 'Puerto'), ('North America', 'Saint'), ('South America', 'Brazil'), ('South America', 'Argentina'), ('South America', 'Bolivia'), ('South America', 'Chile'), ('South America', 'Columbia'), ('South America', 'Ecuador'), ('South America', 'French Guiana'), ('South America', 'Guyana'), ('South America', 'Paraguay'), ('South America', 'Peru'), ('South America', 'Suriname'), ('South America', 'Uruguay'), ('South America', 'Venezuela')) t(region, name) WHERE t.region = rr.region) OR (rr.region = 'Middle East' AND starts_with(b.country_region, 'Emirates'))
