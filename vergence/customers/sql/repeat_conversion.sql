WITH paid AS (
    SELECT client_id, day, area, dense_rank() OVER (PARTITION BY client_id ORDER BY day) AS visit
    FROM domestic_lines LEFT JOIN salons ON pos_code = pos
    WHERE client_id <> '' AND day IS NOT NULL AND price > 0
), per_client AS (
    SELECT min(area) FILTER (visit = 1) AS area, year(min(day))::INT AS cohort_year,
        min(day) FILTER (visit = 2) - min(day) AS pause
    FROM paid GROUP BY client_id
)
SELECT area, cohort_year, count(*) AS clients, count(pause) AS repeat_clients,
    count(pause) / count(*) AS repeat_rate, avg(pause) AS mean_days_to_repeat
FROM per_client GROUP BY ALL
