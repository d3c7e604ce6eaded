-- The observation log without exact repeated lines.
SELECT DISTINCT sno, observation_date, province_state, country_region, last_update, confirmed, deaths, recovered
FROM daily_reports
