-- The share of the upserts that name each combination of components.
WITH counted AS (
    SELECT ['UNKNOWN', 'CORE_ONLY', 'DERIVED_ONLY', 'BOTH'][
            1 + list_contains(columns_to_update, 'core_study_record')::INT
            + 2 * list_contains(columns_to_update, 'derived_section_norm_json')::INT
        ] AS change_pattern,
        count(*) AS record_count,
        (SELECT count(*) FROM pending_upserts) AS total
    FROM pending_upserts GROUP BY change_pattern
)
SELECT change_pattern, record_count,
    ((20000 * record_count + total) // (2 * total)) / 100 AS percentage,
    (rank() OVER (ORDER BY record_count DESC))::INT AS position
FROM counted
