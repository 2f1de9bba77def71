"""DuckDB SQL equivalents of :mod:`legwork.plans.csv_tables`."""

from legwork.operators import trips_sql as sql
from legwork.sources.exports_sql import EXPORT_HEADERS_SQL, EXPORT_RECORDS_SQL

LOAD_CSV_FOLDER_SQL = rf"""
    WITH checked AS (
        SELECT file_name, count(*) AS records, bool_and(well_quoted AND len(fields) = len(names)) AS sound
        FROM ({EXPORT_RECORDS_SQL}) GROUP BY file_name),
    files AS (
        SELECT file_name, fields, coalesce(records, 0) AS records, well_quoted AND sound IS NOT FALSE AS loadable,
               regexp_replace(regexp_replace(file_name[:-5], '[^A-Za-z0-9]', '_', 'g'), '^([0-9])', '_\1') AS table_name
        FROM drop_files LEFT JOIN ({EXPORT_HEADERS_SQL}) USING (file_name) LEFT JOIN checked USING (file_name)
        WHERE file_name LIKE '%.csv')
    SELECT file_name, table_name,
           CASE WHEN fields IS NULL THEN 'no_header' WHEN NOT loadable THEN 'malformed'
                WHEN file_name > min(file_name) FILTER (loadable) OVER (PARTITION BY lower(table_name))
                THEN 'name_taken'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', records, NULL) AS row_count,
           if(outcome = 'loaded', fields, NULL) AS column_names
    FROM files"""

CSV_SCHEMA_REPORT_SQL = f"""
    WITH columns AS (
        SELECT file_name, generate_subscripts(column_names, 1)::INTEGER AS column_no,
               unnest(column_names) AS column_name
        FROM ({LOAD_CSV_FOLDER_SQL})),
    cells AS (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM ({EXPORT_RECORDS_SQL}))
    SELECT file_name, column_no, column_name,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]{{0,17}})')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]{{0,17}})([.][0-9]+)?')) THEN 'double'
                WHEN count({sql.try_parse_timestamp("value")}) < count(value) THEN 'string'
                WHEN bool_or(value LIKE '%:%') THEN 'timestamp'
                ELSE 'date' END AS inferred_type,
           count(field) - count(value) AS null_values
    FROM columns LEFT JOIN (SELECT *, nullif(field, '') AS value FROM cells) USING (file_name, column_no)
    GROUP BY ALL"""
