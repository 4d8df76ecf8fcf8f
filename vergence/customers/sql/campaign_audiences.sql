WITH buyers AS (
    SELECT client_id, max(day) AS last_date FROM domestic_lines WHERE client_id <> '' GROUP BY ALL
), members AS (
    SELECT 'no_exam' AS audience, * FROM buyers ANTI JOIN domestic_booked USING (client_id)
    UNION
    SELECT 'winback', * FROM buyers WHERE last_date < '2025-04-12'
    UNION
    SELECT 'rebook', client_id, registered_at::DATE FROM domestic_booked WHERE client_id <> ''
    QUALIFY registered_at = max(registered_at) OVER (PARTITION BY client_id)
        AND status_post = 'canceled'
)
SELECT *, coalesce((
    SELECT bool_and(consent_marketing_sms IS TRUE) FROM customer_profiles
    WHERE unique_id = client_id
), false) AS sms_consent
FROM members
