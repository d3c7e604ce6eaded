-- Lines with a valid month/day/year date, the date typed, every other column unchanged.
SELECT sno, CAST(try_strptime(trim(observation_date), '%m/%d/%Y') AS DATE) AS observation_date, province_state, country_region, last_update, confirmed, deaths, recovered
FROM daily_reports WHERE regexp_matches(trim(observation_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(observation_date), '%m/%d/%Y') IS NOT NULL
