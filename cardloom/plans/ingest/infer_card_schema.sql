SELECT field_name, count(*) AS n_present, count(*) FILTER (kind IS NULL) AS n_null,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS inferred_type
FROM sent_fields GROUP BY field_name
