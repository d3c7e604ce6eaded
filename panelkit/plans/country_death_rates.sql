-- Monthly death rate per country (new deaths / new confirmed), March 2020 .. April 2021, ranked by its mean.
-- The mean covers the unrounded rates of March-June 2020 and August 2020-April 2021, summed in month order.
WITH c AS (
  SELECT country_region,
    sum(d_2020_01_31) AS m01,
    sum(d_2020_02_29) AS m02,
    sum(d_2020_03_31) AS m03,
    sum(d_2020_04_30) AS m04,
    sum(d_2020_05_31) AS m05,
    sum(d_2020_06_30) AS m06,
    sum(d_2020_07_31) AS m07,
    sum(d_2020_08_31) AS m08,
    sum(d_2020_09_30) AS m09,
    sum(d_2020_10_31) AS m10,
    sum(d_2020_11_30) AS m11,
    sum(d_2020_12_31) AS m12,
    sum(d_2021_01_31) AS m13,
    sum(d_2021_02_28) AS m14,
    sum(d_2021_03_31) AS m15,
    sum(d_2021_04_30) AS m16
  FROM confirmed_global WHERE country_region IS NOT NULL GROUP BY 1),
d AS (
  SELECT country_region,
    sum(d_2020_01_31) AS m01,
    sum(d_2020_02_29) AS m02,
    sum(d_2020_03_31) AS m03,
    sum(d_2020_04_30) AS m04,
    sum(d_2020_05_31) AS m05,
    sum(d_2020_06_30) AS m06,
    sum(d_2020_07_31) AS m07,
    sum(d_2020_08_31) AS m08,
    sum(d_2020_09_30) AS m09,
    sum(d_2020_10_31) AS m10,
    sum(d_2020_11_30) AS m11,
    sum(d_2020_12_31) AS m12,
    sum(d_2021_01_31) AS m13,
    sum(d_2021_02_28) AS m14,
    sum(d_2021_03_31) AS m15,
    sum(d_2021_04_30) AS m16
  FROM deaths_global WHERE country_region IS NOT NULL GROUP BY 1),
r AS (
  SELECT c.country_region,
    CAST(d.m01 AS DOUBLE) / NULLIF(c.m01, 0) AS r01,
    CAST((d.m02 - d.m01) AS DOUBLE) / NULLIF((c.m02 - c.m01), 0) AS r02,
    CAST((d.m03 - d.m02) AS DOUBLE) / NULLIF((c.m03 - c.m02), 0) AS r03,
    CAST((d.m04 - d.m03) AS DOUBLE) / NULLIF((c.m04 - c.m03), 0) AS r04,
    CAST((d.m05 - d.m04) AS DOUBLE) / NULLIF((c.m05 - c.m04), 0) AS r05,
    CAST((d.m06 - d.m05) AS DOUBLE) / NULLIF((c.m06 - c.m05), 0) AS r06,
    CAST((d.m07 - d.m06) AS DOUBLE) / NULLIF((c.m07 - c.m06), 0) AS r07,
    CAST((d.m08 - d.m07) AS DOUBLE) / NULLIF((c.m08 - c.m07), 0) AS r08,
    CAST((d.m09 - d.m08) AS DOUBLE) / NULLIF((c.m09 - c.m08), 0) AS r09,
    CAST((d.m10 - d.m09) AS DOUBLE) / NULLIF((c.m10 - c.m09), 0) AS r10,
    CAST((d.m11 - d.m10) AS DOUBLE) / NULLIF((c.m11 - c.m10), 0) AS r11,
    CAST((d.m12 - d.m11) AS DOUBLE) / NULLIF((c.m12 - c.m11), 0) AS r12,
    CAST((d.m13 - d.m12) AS DOUBLE) / NULLIF((c.m13 - c.m12), 0) AS r13,
    CAST((d.m14 - d.m13) AS DOUBLE) / NULLIF((c.m14 - c.m13), 0) AS r14,
    CAST((d.m15 - d.m14) AS DOUBLE) / NULLIF((c.m15 - c.m14), 0) AS r15,
    CAST((d.m16 - d.m15) AS DOUBLE) / NULLIF((c.m16 - c.m15), 0) AS r16
  FROM c JOIN d ON c.country_region = d.country_region),
l AS (
  SELECT *, list_filter([r03, r04, r05, r06, r08, r09, r10, r11, r12, r13, r14, r15, r16], lambda x: x IS NOT NULL) AS terms FROM r),
m AS (
  SELECT *, CASE WHEN len(terms) = 0 THEN 0.0
                 ELSE list_reduce(list_prepend(0.0, terms), lambda a, b: a + b) / len(terms) END AS mean FROM l)
SELECT country_region AS COUNTRY,
  TRY_CAST(CAST(mean AS VARCHAR) AS DECIMAL(4,3)) AS AVG,
  TRY_CAST(CAST(r03 AS VARCHAR) AS DECIMAL(4,3)) AS MAR20, TRY_CAST(CAST(r04 AS VARCHAR) AS DECIMAL(4,3)) AS APR20, TRY_CAST(CAST(r05 AS VARCHAR) AS DECIMAL(4,3)) AS MAY20, TRY_CAST(CAST(r06 AS VARCHAR) AS DECIMAL(4,3)) AS JUN20, TRY_CAST(CAST(r07 AS VARCHAR) AS DECIMAL(4,3)) AS JUL20, TRY_CAST(CAST(r08 AS VARCHAR) AS DECIMAL(4,3)) AS AUG20, TRY_CAST(CAST(r09 AS VARCHAR) AS DECIMAL(4,3)) AS SEP20, TRY_CAST(CAST(r10 AS VARCHAR) AS DECIMAL(4,3)) AS OCT20, TRY_CAST(CAST(r11 AS VARCHAR) AS DECIMAL(4,3)) AS NOV20, TRY_CAST(CAST(r12 AS VARCHAR) AS DECIMAL(4,3)) AS DEC20, TRY_CAST(CAST(r13 AS VARCHAR) AS DECIMAL(4,3)) AS JAN21, TRY_CAST(CAST(r14 AS VARCHAR) AS DECIMAL(4,3)) AS FEB21, TRY_CAST(CAST(r15 AS VARCHAR) AS DECIMAL(4,3)) AS MAR21, TRY_CAST(CAST(r16 AS VARCHAR) AS DECIMAL(4,3)) AS APR21
FROM m
ORDER BY AVG DESC NULLS LAST, COUNTRY
