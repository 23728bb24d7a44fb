WITH cells AS (
    SELECT 'zone_hourly' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM zone_hourly) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'zone_dim', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM zone_dim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'zone_boundaries', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM zone_boundaries) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subway_arrivals', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subway_arrivals) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'zone_hourly' AS table_name, column_name, column_type FROM (DESCRIBE zone_hourly)
    UNION ALL SELECT 'zone_dim', column_name, column_type FROM (DESCRIBE zone_dim)
    UNION ALL SELECT 'zone_boundaries', column_name, column_type FROM (DESCRIBE zone_boundaries)
    UNION ALL SELECT 'subway_arrivals', column_name, column_type FROM (DESCRIBE subway_arrivals)
)
SELECT table_name, column_name,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(column_type)
       END AS data_type,
       count(cells.column_name) AS row_count, row_count - count(v) AS null_count, count(DISTINCT v) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3
