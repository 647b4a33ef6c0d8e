-- Changes that follow a DELETE of their study.
WITH changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL)
SELECT change_id, nct_id, lag(change_id) OVER history AS delete_change_id,
    (changed_at::DATE - lag(changed_at::DATE) OVER history)::INT AS days_absent,
    core_study_record = (
        lag(if(operation_type = 'DELETE', NULL, [core_study_record]) IGNORE NULLS) OVER history
    )[1] AS same_core
FROM changes
WINDOW history AS (PARTITION BY nct_id ORDER BY changed_at, change_id)
QUALIFY operation_type <> 'DELETE' AND lag(operation_type) OVER history = 'DELETE'
