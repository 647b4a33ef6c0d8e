-- INSERTs of a live study, and other changes of one that is not live.
WITH changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL)
SELECT change_id, nct_id, operation_type,
    lag(operation_type) OVER (PARTITION BY nct_id ORDER BY changed_at, change_id)
        AS previous_operation
FROM changes
QUALIFY (operation_type = 'INSERT') = coalesce(previous_operation <> 'DELETE', false)
