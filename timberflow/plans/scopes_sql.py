"""Reference statements (DuckDB) of the scope jobs in :mod:`timberflow.plans.scopes`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import scope

CODE_COLUMNS = (
    "country, due_diligence_policy, year_signature, year_implementation, classification, code, parent_code, level"
)

HIERARCHY_EXPAND_SQL = """SELECT d.country, d.due_diligence_policy, d.year_signature, d.year_implementation,
       d.classification, h.code, h.parent_code, h.level
FROM due_diligence_codes d JOIN hs_catalogue h ON h.classification = d.classification AND h.parent_code = d.code
WHERE d.level = '4'"""

REGULATED_CODES_HS6_SQL = f"WITH {scope()} SELECT {CODE_COLUMNS} FROM scope_hs6"

PLACEBO_CODES_HS6_SQL = f"WITH {scope('placebo_codes', placebo=True)} SELECT {CODE_COLUMNS} FROM scope_hs6"

MEMBER_EXPAND_SQL = f"WITH {scope()} SELECT reporter_desc, reporter_iso, due_diligence_policy FROM scope_members"

BUILD_REGULATED_SCOPE_SQL = f"WITH {scope()} SELECT * FROM scope"

BUILD_PLACEBO_SCOPE_SQL = f"WITH {scope('placebo_codes', placebo=True)} SELECT * FROM scope"

SCOPE_SIZE_BY_LAW_SQL = f"""WITH {scope(name='reg')},
{scope('placebo_codes', placebo=True, name='pla')},
both_scopes AS (SELECT 'regulated' AS scope, * FROM reg UNION ALL SELECT 'placebo', * FROM pla)
SELECT scope, due_diligence_policy, classification, count(DISTINCT code) AS products,
       count(DISTINCT reporter_iso) AS members, count(*) AS rows
FROM both_scopes GROUP BY ALL"""

CATALOGUE_INTEGRITY_SQL = """SELECT classification, code, level, parent_code, 'orphan' AS problem
FROM hs_catalogue c WHERE level IN ('4', '6') AND NOT EXISTS (
  SELECT 1 FROM hs_catalogue p WHERE p.classification = c.classification AND p.code = c.parent_code)
UNION ALL
SELECT classification, code, level, parent_code, 'level_mismatch' FROM hs_catalogue
WHERE NOT coalesce(length(code) = TRY_CAST(level AS INTEGER), FALSE)
UNION ALL
SELECT classification, code, level, parent_code, 'prefix_mismatch' FROM hs_catalogue
WHERE level IN ('4', '6') AND NOT starts_with(code, parent_code)"""

EDITION_CONCORDANCE_SQL = """WITH codes AS (SELECT DISTINCT classification, code FROM hs_catalogue WHERE level = '6'),
eds AS (SELECT classification AS e, lead(classification) OVER (ORDER BY classification) AS nxt
        FROM (SELECT DISTINCT classification FROM hs_catalogue)),
pairs AS (SELECT e AS from_edition, nxt AS to_edition FROM eds WHERE nxt IS NOT NULL),
a AS (SELECT from_edition, to_edition, code FROM pairs JOIN codes ON codes.classification = from_edition),
b AS (SELECT from_edition, to_edition, code FROM pairs JOIN codes ON codes.classification = to_edition)
SELECT *, 'dropped' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'added' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""
