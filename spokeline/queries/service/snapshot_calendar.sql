WITH polls AS (
    SELECT extracted_at, extracted_at AT TIME ZONE 'Europe/Paris' AS wall_clock, count(*) AS n
    FROM station_status
    GROUP BY ALL
)
SELECT extracted_at, wall_clock::DATE AS day_date,
       time_bucket(INTERVAL 1 HOUR, extracted_at) AS hour_slot,
       hour(wall_clock)::INT AS hour_of_day, dayofweek(wall_clock)::INT AS day_of_week,
       rpad(dayname(wall_clock), 9, ' ') AS day_name,
       if(isodow(wall_clock) > 5, 'Weekend', 'Weekday') AS day_type,
       if(hour_of_day IN (7, 8, 9), 'Morning Rush',
          if(hour_of_day IN (17, 18, 19), 'Evening Rush', 'Off-Peak')) AS time_period,
       if(hour_of_day >= 22 OR hour_of_day <= 6, 'Night', time_period) AS time_period_with_night,
       n AS status_rows
FROM polls
