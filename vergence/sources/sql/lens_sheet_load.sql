WITH titles AS (
    SELECT DISTINCT file_name, list_position(cells, title) AS place,
        make_date(title[:4]::INT, coalesce(try_cast(title[6:] AS INT), 0) + 1, 1) AS month
    FROM (SELECT *, unnest(cells) AS title FROM sheet_rows WHERE sheet = 'lens' AND row_no = 0)
    WHERE regexp_full_match(title, '\d{4}(\.([1-9]|10|11))?')
), volumes AS (
    SELECT file_name, row_no, month, cells[1] AS team_label,
        (SELECT min(pos_code) FROM salons s WHERE s.team_label = cells[1]) AS pos_code,
        cells[place]::BIGINT AS volume
    FROM sheet_rows JOIN titles USING (file_name)
    WHERE row_no > 0 AND cells[1] <> 'Total' AND NOT starts_with(cells[1], 'Zastosowane filtry')
        AND regexp_full_match(cells[place], '\d+')
)
SELECT *, (sum(volume) OVER (PARTITION BY file_name, month))::BIGINT AS month_total,
    volume / nullif(month_total, 0) AS share
FROM volumes
