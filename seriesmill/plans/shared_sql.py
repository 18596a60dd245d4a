"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

from seriesmill.functions.cells import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SERIES_COLUMNS_SQL = "['series_id', 'year', 'period', 'value', 'footnote_codes']"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def missing_to_null_sql(expr: str) -> str:
    """Build SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def number_sql(expr: str, limit: str = "1e15") -> str:
    """Build SQL that parses a double, returning null if it is invalid or out of range."""
    number = (
        f"try_cast(regexp_extract({trim_sql(expr)}, '^{_NUMBER_PATTERN}$') AS DOUBLE)"
    )
    return f"CASE WHEN abs({number}) < {limit} THEN {number} + 0.0 END"


def integer_sql(expr: str, limit: str = "1e15") -> str:
    """Build SQL that parses a number as ``number_sql`` does and truncates it toward zero."""
    return f"trunc({number_sql(expr, limit)})::BIGINT"


def year_sql(expr: str) -> str:
    """Build SQL that parses a year, returning null if it is invalid or out of range."""
    return integer_sql(expr, "1e4")


def lenient_lines_sql(lines: str) -> str:
    """Build SQL that casts the fields of raw series lines, keeping incomplete rows."""
    return f"""(
    SELECT * REPLACE (
        {missing_to_null_sql("series_id")} AS series_id, {year_sql("year")} AS year,
        {missing_to_null_sql("period")} AS period, {number_sql("value")} AS value)
    FROM {lines})"""


def valid_lines_sql(lines: str) -> str:
    """Build SQL that casts and trims the fields of raw series lines, dropping incomplete rows."""
    return f"""(
    SELECT * REPLACE ({trim_sql("series_id")} AS series_id, {trim_sql("period")} AS period)
    FROM {lenient_lines_sql(lines)}
    WHERE series_id IS NOT NULL AND year IS NOT NULL
      AND period IS NOT NULL AND value IS NOT NULL)"""


def typed_population_sql(records: str) -> str:
    """Build SQL that casts ``year`` and ``population`` in raw records to integers."""
    return f"""(
    SELECT * REPLACE ({year_sql("year")} AS year, {integer_sql("population")} AS population)
    FROM {records})"""


def _split_cells_sql(line: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return rf"""list_transform(
        regexp_extract_all({line} || chr(9), '({quoted_pattern}|[^\t]*)\t', 1),
        lambda cell: CASE WHEN regexp_full_match(cell, '{quoted_pattern}')
                          THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""


def valid_json_sql(text: str) -> str:
    """Build a strict JSON validity check; DuckDB's own also accepts NaN and trailing commas."""
    masked = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({masked}, '(?i)nan|inf|,\s*[\]}}]'))"


def explode_records_sql(documents: str) -> str:
    """Build SQL that explodes each JSON ``body`` into one row per ``record``, with its ``pos``."""
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (body, items), unnest(items) AS record,
               (generate_subscripts(items, 1) - 1)::INTEGER AS pos
        FROM (SELECT *, json_extract(CASE WHEN {valid_json_sql("body")} THEN body END, '$.data[*]')
                        AS items
              FROM {documents}))
    WHERE json_type(record) = 'OBJECT')"""


def json_field_sql(name: str) -> str:
    """Build SQL that extracts the last JSON field of ``record`` with this normalized name."""
    return f"""list_filter(
        list_zip(json_keys(record), json_extract(record, '$.*')),
        lambda pair: replace(lower({trim_sql("pair[1]")}), ' ', '_') = '{name}')[-1][2]"""


def figures_sql(records: str) -> str:
    """Build SQL that extracts typed ``year`` and ``population`` columns from JSON records."""
    return typed_population_sql(f"""(
        SELECT *, {json_field_sql("year")} ->> '$' AS year,
               {json_field_sql("population")} ->> '$' AS population
        FROM {records})""")


def series_files_sql(files: str) -> str:
    """Build SQL that parses ``content`` into ``lines``, header ``names`` and ``readable``."""
    return rf"""(
    SELECT *, list_sort(list_filter(names, lambda name: name IN {_SERIES_COLUMNS_SQL}))
              = list_sort({_SERIES_COLUMNS_SQL}) AS readable
    FROM (
        SELECT *, coalesce(list_transform({_split_cells_sql("lines[1]")},
                                          lambda name: lower({trim_sql("name")})), []) AS names
        FROM (
            SELECT * EXCLUDE (content), coalesce(list_filter(
                regexp_split_to_array(
                    regexp_replace(try(decode(content)), '^\x{{feff}}', ''), '\r?\n'),
                lambda line: line <> ''), []) AS lines
            FROM {files})))"""


def line_cells_sql(files: str) -> str:
    """Build SQL that explodes ``content`` into data lines with ``line_no`` and ``cells``."""
    return f"""(
    SELECT * EXCLUDE (line), {_split_cells_sql("line")} AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line,
                 generate_subscripts(lines[2:], 1) AS line_no
          FROM {series_files_sql(files)}))"""


def file_lines_sql(files: str) -> str:
    """Build SQL that parses the data lines of readable files into the five series columns."""
    columns = ", ".join(
        f"{missing_to_null_sql(f'cells[list_position(names, {name!r})]')} AS {name}"
        for name in ("series_id", "year", "period", "value", "footnote_codes")
    )
    return f"""(
    SELECT * EXCLUDE (names, readable, cells), {columns}
    FROM {line_cells_sql(files)} WHERE readable)"""


LENIENT_LINES_SQL = lenient_lines_sql("observations")
USABLE_LINES_SQL = valid_lines_sql("observations")

STRICT_SERIES_SQL = f"""(
    SELECT series_id, year, period, arg_max(value, line_id) AS value
    FROM {USABLE_LINES_SQL} GROUP BY ALL)"""

QUARTERLY_SERIES_SQL = f"""(
    SELECT *, year * 4 + try_cast(period[3] AS BIGINT) - 1 AS quarter
    FROM {STRICT_SERIES_SQL} WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04'))"""

YEARLY_SUMS_SQL = f"""(
    SELECT series_id, year, round(sum(value), 6) + 0.0 AS total_value, count(*) AS periods
    FROM {STRICT_SERIES_SQL} GROUP BY ALL)"""

ACCEPTED_RECORDS_SQL = explode_records_sql(
    "(SELECT * FROM api_responses WHERE status < 400)"
)

STORED_DOCUMENTS_SQL = """(
    SELECT feed_id, try(decode(content)) AS body FROM bucket_objects
    WHERE object_key = 'population.json')"""

CURRENT_FILES_SQL = """(
    SELECT feed_id, content FROM bucket_objects WHERE object_key = 'pr.data.0.Current')"""
CURRENT_LINES_SQL = lenient_lines_sql(file_lines_sql(CURRENT_FILES_SQL))


def feed_summary_sql(documents: str) -> str:
    """Build SQL that summarizes feeds with a usable series file and ``body`` in ``documents``."""
    return f"""(
    WITH lines AS {CURRENT_LINES_SQL},
    records AS {figures_sql(explode_records_sql(documents))},
    statistics AS (
        SELECT feed_id, avg(population) FILTER (year BETWEEN 2013 AND 2018) AS mean_population,
               stddev_samp(population) FILTER (year BETWEEN 2013 AND 2018) AS std_population
        FROM records GROUP BY ALL
        HAVING count({json_field_sql("year")}) > 0 AND count({json_field_sql("population")}) > 0),
    best_years AS (
        SELECT feed_id, count(DISTINCT series_id) AS size
        FROM lines WHERE year IS NOT NULL GROUP BY ALL),
    joined AS (
        SELECT lines.feed_id, count(*) AS size
        FROM lines LEFT JOIN records
          ON lines.feed_id = records.feed_id AND lines.year IS NOT DISTINCT FROM records.year
        WHERE series_id = 'PRS30006032' AND period = 'Q01' GROUP BY ALL)
    SELECT feed_id, 'analytics complete' AS status, mean_population, std_population,
           coalesce(best_years.size, 0) AS best_years_count, coalesce(joined.size, 0) AS report_rows
    FROM {series_files_sql(CURRENT_FILES_SQL)} JOIN statistics USING (feed_id)
    LEFT JOIN best_years USING (feed_id) LEFT JOIN joined USING (feed_id)
    WHERE readable)"""


FEED_FIGURES_SQL = feed_summary_sql(STORED_DOCUMENTS_SQL)
