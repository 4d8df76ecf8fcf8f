WITH named AS (
    SELECT r.file_name, r.row_no,
        r.cells[list_position(h.cells, 'pos')] AS label,
        r.cells[list_position(h.cells, 'registration_date')] AS registered,
        r.cells[list_position(h.cells, 'exam_datetime')] AS exam,
        r.cells[list_position(h.cells, 'source')] AS source,
        r.cells[list_position(h.cells, 'status_post')] AS status_post,
        r.cells[list_position(h.cells, 'client_id')] AS client_id
    FROM sheet_rows r LEFT JOIN sheet_rows h ON h.file_name = r.file_name AND h.row_no = 0
    WHERE r.sheet = 'bookings' AND r.row_no > 0
), typed AS (
    SELECT *, regexp_replace(label, '^Badanie ', '') AS salon,
        CASE WHEN strftime(try_cast(registered AS DATE), '%Y-%m-%d') = registered
            THEN try_cast(registered AS DATE) END AS registration_date,
        CASE WHEN strftime(try_cast(exam AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = exam
            THEN try_cast(exam AS TIMESTAMP) END AS exam_at
    FROM named WHERE coalesce(label, '') NOT IN ('Praga', 'Badanie Praga')
)
SELECT file_name, row_no, salon, pos_code, area, location_type, registration_date, exam_at,
    (exam_at::DATE - registration_date)::INT AS lead_time_days,
    date_trunc('month', registration_date)::DATE AS month, year(registration_date)::INT AS year,
    source, status_post, client_id
FROM typed LEFT JOIN salons ON booking_label = salon
QUALIFY row_number() OVER (PARTITION BY file_name, row_no ORDER BY pos_code) = 1
