WITH merged AS (
    SELECT client_id, event_id, min(registered_at) AS booked_at, min(status_post) AS status
    FROM domestic_booked
    WHERE client_id <> '' AND event_id IS NOT NULL AND registered_at IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM 'canceled') OVER client AS breaks,
        lead(event_id) OVER client AS next_event_id, lead(status) OVER client AS next_status,
        (lead(booked_at::DATE) OVER client - booked_at::DATE)::INT AS days_to_next
    FROM merged
    WINDOW client AS (PARTITION BY client_id ORDER BY booked_at, event_id)
)
SELECT client_id, event_id,
    (row_number() OVER (PARTITION BY client_id, breaks ORDER BY booked_at, event_id))::INT
        AS run_position,
    next_event_id, next_status, days_to_next
FROM linked WHERE status = 'canceled'
