-- Observation log lines per hour of their readable last_update time.
WITH t AS (SELECT coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'), try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS ts FROM daily_reports)
SELECT date_trunc('hour', ts) AS window_start, count(*) AS lines FROM t WHERE ts IS NOT NULL GROUP BY 1
