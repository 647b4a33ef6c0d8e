-- Volumes and live studies for every day of the log.
WITH changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL),
steps AS (
    SELECT *, changed_at::DATE AS change_date, operation_type <> 'DELETE' AS live,
        lag(operation_type <> 'DELETE', 1, false)
            OVER (PARTITION BY nct_id ORDER BY changed_at, change_id) AS was_live
    FROM changes
),
calendar AS (
    SELECT unnest(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY))::DATE
        AS change_date
    FROM steps
)
SELECT change_date,
    count(*) FILTER (operation_type = 'INSERT') AS inserts,
    count(*) FILTER (operation_type = 'UPDATE') AS updates,
    count(*) FILTER (operation_type = 'DELETE') AS deletions,
    count(*) FILTER (live AND list_contains(columns_to_update, 'core_study_record'))
        AS core_upserts,
    count(*) FILTER (live AND list_contains(columns_to_update, 'derived_section_norm_json'))
        AS derived_upserts,
    avg(count(change_id)) OVER (ORDER BY change_date ROWS 6 PRECEDING) AS week_average,
    (sum(sum(live::INT - was_live::INT)) OVER (ORDER BY change_date))::BIGINT AS live_studies
FROM calendar LEFT JOIN steps USING (change_date)
GROUP BY change_date
