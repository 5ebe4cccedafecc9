"""DuckDB reference queries for the heart exam cleaning jobs."""

from fitloom.jobs.heart.exams import (
    VALID_CODES,
    CATEGORICAL_COLUMNS,
    FIELDS,
    PREDICTORS,
    STRING_COLUMNS,
)


def _parse_decimal_sql(text_expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({text_expr}, ' *-?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST({text_expr} AS DOUBLE) END"


def _valid_or_null_sql(field: str, value_expr: str) -> str:
    if field in VALID_CODES:
        return f"CASE WHEN {value_expr} IN {tuple(VALID_CODES[field])} THEN TRY_CAST({value_expr} AS INTEGER) END AS {field}"
    return f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END AS {field}"


def _design_columns_sql(name: str) -> str:
    if name not in VALID_CODES:
        return name
    indicators = (
        f"({name} = {code})::INTEGER AS {name}_{'m' if name == 'sex' else code}"
        for code in VALID_CODES[name][1:]
    )
    return ", ".join(indicators)


def _dense_code_sql(name: str) -> str:
    return f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INTEGER AS {name}"


_NAMES_IF_NULL = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in FIELDS)
_MISSING_FIELDS = f"list_filter([{_NAMES_IF_NULL}], lambda x: x IS NOT NULL)"

_EXAMS_CTE = f"""
WITH fields AS (
    SELECT exam_id, clinic_id,
        {", ".join(_valid_or_null_sql(name, _parse_decimal_sql(name) if name in STRING_COLUMNS else name) for name in FIELDS)}
    FROM heart_exams
), exams AS (
    SELECT *, (hd > 0)::INTEGER AS label, if(hd > 0, 'Unhealthy', 'Healthy') AS status, {_MISSING_FIELDS} AS gaps FROM fields
), complete AS (
    SELECT * FROM exams WHERE len(gaps) = 0
)"""

HEART_FILE_INGEST = f"""
WITH lines AS (
    SELECT DISTINCT line_id, file_name, string_split(line, ',') AS pieces FROM heart_lines
), fields AS (
    SELECT *, {", ".join(_valid_or_null_sql(name, _parse_decimal_sql(f"pieces[{index}]")) for index, name in enumerate(FIELDS, start=1))}
    FROM lines
), checked AS (
    SELECT *, CASE
        WHEN len(pieces) <> 14 THEN 'malformed'
        WHEN len({_MISSING_FIELDS}) > len(list_filter(pieces, lambda piece: trim(piece, ' ') IN ('', '?'))) THEN 'invalid'
        WHEN len({_MISSING_FIELDS}) > 0 THEN 'incomplete'
        ELSE 'complete' END AS status
    FROM fields
)
SELECT line_id, file_name, status,
    {", ".join(f"if(status LIKE '%complete', {name}, NULL) AS {name}" for name in FIELDS)}
FROM checked
"""

MISSING_ROWS = f"""{_EXAMS_CTE}
SELECT exam_id, clinic_id, array_to_string(gaps, ',') AS missing_fields, len(gaps)::INTEGER AS n_missing
FROM exams WHERE len(gaps) > 0
"""

MISSING_FIELD_COUNTS = f"""{_EXAMS_CTE}
SELECT column_name, count(*) FILTER (list_contains(gaps, column_name)) AS n_missing, count(*) AS n_rows,
    count(*) FILTER (len(gaps) > 0) AS n_incomplete
FROM (SELECT gaps, unnest({FIELDS}) AS column_name FROM exams) GROUP BY column_name
"""

HEART_COMPLETE_CASES = f"""{_EXAMS_CTE}
SELECT * REPLACE (if(sex = 0, 'F', 'M') AS sex) FROM (SELECT exam_id, {", ".join(PREDICTORS)}, status FROM complete)
"""

HEART_FACTOR_CODES = f"""{_EXAMS_CTE}
SELECT exam_id, {", ".join(map(_dense_code_sql, CATEGORICAL_COLUMNS))} FROM exams
"""

CLASS_BALANCE = """
SELECT clinic_id, n, positives, positives / n AS rate, (n - positives) / nullif(positives, 0) AS positive_weight,
    sum(positives) OVER () / sum(n) OVER () AS overall_rate
FROM (
    SELECT clinic_id, count(*) AS n, count(*) FILTER (hd > 0) AS positives
    FROM heart_exams WHERE clinic_id IS NOT NULL AND hd BETWEEN 0 AND 4 GROUP BY clinic_id
)
"""

HEART_CONTINGENCY = f"""{_EXAMS_CTE}, cells AS (
    SELECT label, unnest({CATEGORICAL_COLUMNS}) AS factor,
        unnest([if(sex = 0, 'F', 'M'), {", ".join(f"{name}::VARCHAR" for name in CATEGORICAL_COLUMNS[1:])}]) AS level
    FROM complete
)
SELECT factor, level, unnest(['Healthy', 'Unhealthy']) AS status,
    unnest([count(*) FILTER (label = 0), count(*) FILTER (label = 1)]) AS n
FROM cells GROUP BY factor, level
"""

HEART_DESIGN_MATRIX = f"""{_EXAMS_CTE}
SELECT exam_id, label, 1 AS intercept, {", ".join(map(_design_columns_sql, PREDICTORS))} FROM complete
"""

STRATIFIED_FOLDS = f"""{_EXAMS_CTE}
SELECT exam_id, label, (3 * i // m)::INTEGER AS fold3, (5 * i // m)::INTEGER AS fold5, (10 * i // m)::INTEGER AS fold10
FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY exam_id) - 1 AS i, count(*) OVER (PARTITION BY label) AS m
    FROM complete
)
"""
