-- The number of rows in each stored table.
FROM (VALUES
    ('CORE TABLE', (SELECT count(*) FROM studies_core)),
    ('DERIVED TABLE', (SELECT count(*) FROM studies_derived))
) AS sizes(table_name, total_records)
