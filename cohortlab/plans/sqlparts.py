"""Fragments of DuckDB SQL that state the typing rules of landed rows.

The DuckDB SQL beside each query is an independent statement of what the
query returns, run by DuckDB over the same tables in the tests. These helpers
spell the shared rules (missing tokens, numbers, ids, rounding) once.
"""

from __future__ import annotations

from cohortlab.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(col: str) -> str:
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def number(col: str) -> str:
    text = missing(col)
    stripped = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND NOT isinf(TRY_CAST({stripped} AS DOUBLE)) THEN TRY_CAST({stripped} AS DOUBLE) END)"
    )


def whole(col: str) -> str:
    d = number(col)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) <= 9.0e18 THEN CAST({d} AS BIGINT) END)"


def parse_id(col: str, prefix: str) -> str:
    rest = f"regexp_replace(replace({missing(col)}, '{prefix}', ''), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({rest}, '[+-]?[0-9]+') THEN TRY_CAST({rest} AS BIGINT) END)"


# Typed landed rows with their ids, as a CTE body over the view cell_count_rows.
TYPED_ROWS = f"""
SELECT source_file, line_no, received_at,
       {missing('project')} AS project, {missing('subject')} AS subject,
       {missing('condition')} AS condition, {whole('age')} AS age,
       {missing('sex')} AS sex, {missing('treatment')} AS treatment,
       {missing('response')} AS response, {missing('sample')} AS sample,
       {missing('sample_type')} AS sample_type,
       {whole('time_from_treatment_start')} AS time_from_treatment_start,
       {number('b_cell')} AS b_cell, {number('cd8_t_cell')} AS cd8_t_cell,
       {number('cd4_t_cell')} AS cd4_t_cell, {number('nk_cell')} AS nk_cell,
       {number('monocyte')} AS monocyte,
       {parse_id('project', 'prj')} AS project_id,
       {parse_id('subject', 'sbj')} AS subject_id,
       {parse_id('sample', 'sample')} AS sample_id
FROM cell_count_rows
"""

# Valid typed rows, numbered within each sample, subject and project by arrival.
RANKED_VALID = f"""
SELECT *,
  row_number() OVER (PARTITION BY sample_id ORDER BY received_at, source_file, line_no) AS sample_rank,
  row_number() OVER (PARTITION BY subject_id ORDER BY received_at, source_file, line_no) AS subject_rank,
  row_number() OVER (PARTITION BY project_id ORDER BY received_at, source_file, line_no) AS project_rank
FROM ({TYPED_ROWS}) t
WHERE project_id IS NOT NULL AND subject_id IS NOT NULL AND sample_id IS NOT NULL
"""
