-- Country names differing only in case or surrounding white space across the world panels and the log.
WITH n AS (
  SELECT country_region FROM confirmed_global UNION ALL SELECT country_region FROM deaths_global
  UNION ALL SELECT country_region FROM recovered_global UNION ALL SELECT country_region FROM daily_reports),
c AS (SELECT country_region AS name, count(*) AS rows FROM n WHERE country_region IS NOT NULL GROUP BY 1),
k AS (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS canonical, name, rows FROM c)
SELECT canonical, name, rows FROM k
WHERE canonical IN (SELECT canonical FROM k GROUP BY 1 HAVING count(*) >= 2)
