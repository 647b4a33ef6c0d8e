-- Stored ids that the snapshot lacks, with the columns that hold them.
SELECT nct_id, 'DELETE' AS operation_type,
    string_agg(text_column, ',' ORDER BY text_column) AS columns_to_update
FROM (
    SELECT nct_id, 'core_study_record' AS text_column FROM studies_core
    UNION
    SELECT nct_id, 'derived_section_norm_json' FROM studies_derived
) ANTI JOIN study_snapshot USING (nct_id)
WHERE nct_id IS NOT NULL
GROUP BY nct_id
