"""Reference statements (DuckDB) of the landing-zone jobs in :mod:`timberflow.plans.extracts`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import MIRROR, MIRROR_COLUMNS, clean, latest, scope, score, sides

_LATEST_COLUMNS = (
    "extract, period, reporterCode, flowCode, partnerCode, cmdCode, reporterISO, reporterDesc, partnerISO, "
    "partnerDesc, netWgt, primaryValue, qty, grossWgt, cifvalue, fobvalue, batch, landed_at"
)
_KEY = "extract, period, reporterCode, flowCode, partnerCode, cmdCode"

LATEST_REVISION_REPORTS_SQL = f"WITH {latest()} SELECT {_LATEST_COLUMNS} FROM latest"

UPSERT_CURATED_REPORTS_SQL = LATEST_REVISION_REPORTS_SQL

BATCH_AUDIT_SQL = f"""WITH firsts AS (SELECT {_KEY}, min(landed_at) AS first_landed FROM customs_reports GROUP BY ALL),
rev AS (SELECT r.batch, count(*) FILTER (WHERE r.landed_at > f.first_landed) AS revisions
        FROM customs_reports r JOIN firsts f USING ({_KEY}) GROUP BY r.batch),
dist AS (SELECT batch, count(*) AS d FROM (SELECT DISTINCT * FROM customs_reports) GROUP BY batch)
SELECT c.batch, min(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT cmdCode) AS distinct_products,
       count(*) - any_value(dist.d) AS repeated_rows, any_value(rev.revisions) AS revisions,
       count(*) FILTER (WHERE partnerISO = 'W00') AS world_rows
FROM customs_reports c JOIN dist USING (batch) JOIN rev USING (batch) GROUP BY c.batch"""

QUARANTINE_INVALID_REPORTS_SQL = f"""SELECT {_KEY}, batch, landed_at, reason FROM (
  SELECT *, CASE
    WHEN period IS NULL OR reporterISO IS NULL OR flowCode IS NULL OR partnerISO IS NULL OR cmdCode IS NULL THEN 'null_key'
    WHEN NOT regexp_full_match(period, '[0-9]{{4}}') THEN 'bad_period'
    WHEN flowCode NOT IN ('X', 'M') THEN 'bad_flow'
    WHEN NOT regexp_full_match(cmdCode, '[0-9]{{6}}') THEN 'bad_product'
    WHEN netWgt < 0 OR primaryValue < 0 THEN 'negative_measure'
    WHEN refYear <> TRY_CAST(period AS INTEGER) THEN 'period_mismatch' END AS reason
  FROM customs_reports) WHERE reason IS NOT NULL"""

EXTRACT_SHAPE_SQL = """SELECT extract, count(*) AS rows, CAST(41 AS INTEGER) AS columns, count(*) = 0 AS empty
FROM customs_reports GROUP BY extract"""

OBSERVED_DOMAINS_SQL = """WITH v AS (
  SELECT DISTINCT extract, 'period' AS dimension, period AS value FROM customs_reports WHERE period IS NOT NULL
  UNION SELECT DISTINCT extract, 'product', cmdCode FROM customs_reports WHERE cmdCode IS NOT NULL
  UNION SELECT DISTINCT extract, 'flow', flowCode FROM customs_reports WHERE flowCode IS NOT NULL)
SELECT extract, dimension, value,
       CAST(row_number() OVER (PARTITION BY extract, dimension ORDER BY value) AS INTEGER) AS rank FROM v"""

COVERAGE_CHECK_SQL = f"""WITH {scope()},
requested AS (
  SELECT 'period' AS dimension, CAST(y AS VARCHAR) AS value FROM range(1996, 2025) t(y)
  UNION SELECT 'flow', f FROM (VALUES ('X'), ('M')) t(f)
  UNION SELECT 'product', code FROM scope),
observed AS (
  SELECT DISTINCT 'period' AS dimension, period AS value FROM customs_reports WHERE extract = 'due_diligence'
  UNION SELECT DISTINCT 'product', cmdCode FROM customs_reports WHERE extract = 'due_diligence'
  UNION SELECT DISTINCT 'flow', flowCode FROM customs_reports WHERE extract = 'due_diligence')
SELECT dimension, value, 'missing' AS status FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.dimension = r.dimension AND o.value = r.value)
UNION ALL
SELECT dimension, value, 'unexpected' FROM observed o
WHERE NOT EXISTS (SELECT 1 FROM requested r WHERE o.dimension = r.dimension AND o.value = r.value)"""

PLACEBO_COVERAGE_CHECK_SQL = f"""WITH {scope('placebo_codes', placebo=True)},
requested AS (
  SELECT 'period' AS dimension, CAST(y AS VARCHAR) AS value FROM range(1996, 2025) t(y)
  UNION SELECT 'flow', f FROM (VALUES ('X'), ('M')) t(f)
  UNION SELECT 'product', code FROM scope),
observed AS (
  SELECT DISTINCT 'period' AS dimension, period AS value FROM customs_reports WHERE extract = 'placebo'
  UNION SELECT DISTINCT 'product', cmdCode FROM customs_reports WHERE extract = 'placebo'
  UNION SELECT DISTINCT 'flow', flowCode FROM customs_reports WHERE extract = 'placebo')
SELECT dimension, value, 'missing' AS status FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.dimension = r.dimension AND o.value = r.value)
UNION ALL
SELECT dimension, value, 'unexpected' FROM observed o
WHERE NOT EXISTS (SELECT 1 FROM requested r WHERE o.dimension = r.dimension AND o.value = r.value)"""

LAND_TRADE_EXTRACT_SQL = """SELECT period, reporterISO, reporterDesc, flowCode, partnerISO, partnerDesc, cmdCode,
       CAST(netWgt AS DOUBLE) AS netWgt, CAST(primaryValue AS DOUBLE) AS primaryValue
FROM customs_reports WHERE extract = 'due_diligence'"""

EXPORT_SEMICOLON_CSV_SQL = "SELECT * FROM customs_reports WHERE extract = 'due_diligence'"

MIRROR_FLOWS_LATEST_SQL = f"""WITH {latest('latest_all')},
latest AS (SELECT * FROM latest_all WHERE extract = 'due_diligence'),
{clean(source='latest')},
{sides()},
{MIRROR}
SELECT {MIRROR_COLUMNS} FROM mirror"""

STREAMING_MIRROR_FLOWS_SQL = MIRROR_FLOWS_LATEST_SQL

STREAMING_DISCREPANCY_INDEX_SQL = f"""WITH {latest('latest_all')},
latest AS (SELECT * FROM latest_all WHERE extract = 'due_diligence'),
{clean(source='latest')},
{sides()},
{MIRROR}
SELECT exporter_iso, avg({score()}) AS discrepancies_index
FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso"""

LEAF_ITEMS_SQL = """SELECT DISTINCT par, code, label FROM forestry_params
WHERE par = 'element' OR (par = 'item' AND NOT contains(code, '>'))"""

FORESTRY_COVERAGE_CHECK_SQL = """WITH req AS (SELECT DISTINCT code AS item_code FROM forestry_params
                WHERE par = 'item' AND NOT contains(code, '>')),
obs AS (SELECT DISTINCT item_code FROM forestry_stats)
SELECT item_code, 'missing' AS status FROM (SELECT * FROM req EXCEPT SELECT * FROM obs)
UNION ALL SELECT item_code, 'unexpected' FROM (SELECT * FROM obs EXCEPT SELECT * FROM req)"""

_FORESTRY_WIDE_SQL = """SELECT area, max(area_code_iso3) AS area_iso, item_code, max(item) AS item, year,
  max(value) FILTER (WHERE element_code = '5516') AS production,
  max(value) FILTER (WHERE element_code = '5616') AS import_qty,
  max(value) FILTER (WHERE element_code = '5916') AS export_qty,
  max(value) FILTER (WHERE element_code = '5622') AS import_value,
  max(value) FILTER (WHERE element_code = '5922') AS export_value
FROM (SELECT DISTINCT * FROM forestry_stats) GROUP BY area, item_code, year"""

FORESTRY_BY_ELEMENT_SQL = f"""SELECT area, area_iso, item_code, year, production, import_qty, export_qty,
  import_value, export_value FROM ({_FORESTRY_WIDE_SQL})"""

APPARENT_CONSUMPTION_SQL = f"""WITH wide AS ({_FORESTRY_WIDE_SQL})
SELECT area_iso, item_code, year, production, import_qty, export_qty,
       production + coalesce(import_qty, 0) - coalesce(export_qty, 0) AS consumption
FROM wide WHERE area_iso IS NOT NULL AND production IS NOT NULL"""

LAND_FORESTRY_EXTRACT_SQL = """SELECT area_code_iso3, area, element, item_code, item, year, unit, value FROM forestry_stats"""

LATE_ARRIVALS_BY_PERIOD_SQL = """SELECT extract, period, count(*) AS rows,
  count(*) FILTER (WHERE landed_at >= make_timestamptz(CAST(period AS INTEGER) + 3, 1, 1, 0, 0, 0, 'UTC')) AS late_rows,
  max(landed_at) AS last_landed
FROM customs_reports GROUP BY ALL"""

FORESTRY_CUSTOMS_RECONCILIATION_SQL = f"""WITH wide AS ({_FORESTRY_WIDE_SQL}),
{clean('due_diligence', ('X',), 'exp_reg')},
{clean('placebo', ('X',), 'exp_pla')},
f AS (SELECT area_iso AS iso, year, heading, sum(export_qty) AS forestry_export_qty
      FROM wide JOIN item_products USING (item_code) WHERE area_iso IS NOT NULL AND export_qty IS NOT NULL GROUP BY ALL),
c AS (SELECT reporter_iso AS iso, period AS year, substr(cmd_code, 1, 4) AS heading, sum(net_wgt) AS customs_export_wgt
      FROM (SELECT * FROM exp_reg UNION ALL SELECT * FROM exp_pla)
      WHERE substr(cmd_code, 1, 4) IN (SELECT heading FROM item_products) GROUP BY ALL)
SELECT iso, year, heading, f.forestry_export_qty, c.customs_export_wgt,
       CASE WHEN f.forestry_export_qty > 0 AND c.customs_export_wgt > 0
            THEN c.customs_export_wgt / f.forestry_export_qty END AS kg_per_m3
FROM f FULL JOIN c USING (iso, year, heading)"""

REVISION_EFFECT_ON_INDEX_SQL = f"""WITH {clean()},
{sides()},
{MIRROR},
idx_all AS (SELECT exporter_iso, avg({score()}) AS index_all_versions
            FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso),
idx_cur AS ({STREAMING_DISCREPANCY_INDEX_SQL})
SELECT exporter_iso, index_all_versions, discrepancies_index AS index_current_versions,
       discrepancies_index - index_all_versions AS difference
FROM idx_all FULL JOIN idx_cur USING (exporter_iso)"""
