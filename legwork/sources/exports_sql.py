"""DuckDB SQL that parses export headers and records directly from the archive tables."""


def _fields(line_col: str) -> str:
    """Build SQL that splits on delimiters preceded by an even number of quotes, then unquotes the fields."""
    chunks = f"""string_split({line_col}, '"')"""
    marked_chunks = f"list_transform({chunks}, lambda text, n: if(n % 2 = 1, replace(text, delimiter, chr(31)), text))"
    raw_fields = f"""string_split(array_to_string({marked_chunks}, '"'), chr(31))"""
    return f"""
        {raw_fields} AS raw_fields,
        list_bool_and([regexp_full_match(field, '[^"]*|"([^"]|"")*"') FOR field IN raw_fields]) AS well_quoted,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN raw_fields] AS fields"""


EXPORT_HEADERS_SQL = f"""
    SELECT file_name, delimiter, {_fields("header_line")}
    FROM (SELECT file_name, header_line,
                 first(mark ORDER BY length(replace(header_line, mark, '')), preference) AS delimiter
          FROM (SELECT *, unnest([',', ';', chr(9), '|']) AS mark, unnest([1, 2, 3, 4]) AS preference FROM drop_files)
          WHERE file_name LIKE '%.csv' AND header_line <> '' GROUP BY ALL)"""

EXPORT_RECORDS_SQL = f"""
    SELECT file_name, line_id, names, {_fields("line_text")}
    FROM drop_lines JOIN (SELECT file_name, delimiter, fields AS names FROM ({EXPORT_HEADERS_SQL})) USING (file_name)
    WHERE line_text <> ''"""
