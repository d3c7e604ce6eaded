-- Latest day on or before 2021-05-02 whose total was at most half the 2021-05-02 total.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
l AS (SELECT country_region, max(CASE WHEN obs_date = DATE '2021-05-02' THEN total END) AS latest FROM c GROUP BY 1),
h AS (SELECT l.country_region,
        max(CASE WHEN l.latest > 0 AND c.obs_date <= DATE '2021-05-02' AND 2 * c.total <= l.latest THEN c.obs_date END) AS half_date
      FROM l JOIN c ON l.country_region = c.country_region GROUP BY 1)
SELECT country_region, half_date, CAST(DATE '2021-05-02' - half_date AS INTEGER) AS days FROM h
