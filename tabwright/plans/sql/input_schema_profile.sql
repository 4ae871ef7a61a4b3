WITH counts AS (
    SELECT 'search_log' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM search_log)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'search_test' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM search_test)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'survey_answers' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM survey_answers)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'passengers' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM passengers)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'passengers_test' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM passengers_test)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'houses' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM houses)
    UNPIVOT (n_non_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       (count(*) OVER (PARTITION BY table_name))::INT AS n_columns, n_rows, n_non_null
FROM counts JOIN information_schema.columns USING (table_name, column_name)
