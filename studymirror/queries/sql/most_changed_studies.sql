-- Each month's ten most often updated studies.
WITH changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL),
monthly AS (
    SELECT date_trunc('month', changed_at)::DATE AS change_month, nct_id, count(*) AS updates,
        count(*) FILTER (list_contains(columns_to_update, 'core_study_record')) AS core_updates
    FROM changes WHERE operation_type = 'UPDATE' GROUP BY ALL
)
SELECT change_month,
    (row_number() OVER (PARTITION BY change_month ORDER BY updates DESC, nct_id))::INT AS position,
    nct_id, updates, core_updates
FROM monthly
QUALIFY position <= 10
