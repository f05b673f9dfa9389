"""Reference statements (DuckDB) of the jobs on reconciled flows and report versions."""

from __future__ import annotations

from timberflow.plans.sql_fragments import NON_COUNTRY, latest, scope

_RECONCILED = f"""{latest()},
current_trade AS (
  SELECT DISTINCT period, reporterISO, reporterDesc, flowCode, partnerISO, partnerDesc, cmdCode, netWgt, primaryValue
  FROM latest
  WHERE period <= '2023' AND flowCode IN ('X', 'M') AND reporterDesc <> partnerDesc
    AND NOT regexp_matches(reporterISO, '{NON_COUNTRY}') AND NOT regexp_matches(partnerISO, '{NON_COUNTRY}')),
declared AS (
  SELECT period, exporter_iso, importer_iso, cmd_code,
         sum(v) FILTER (WHERE flowCode = 'X') AS value_exp, sum(v) FILTER (WHERE flowCode = 'M') AS value_imp
  FROM (SELECT period, CASE flowCode WHEN 'X' THEN reporterISO ELSE partnerISO END AS exporter_iso,
               CASE flowCode WHEN 'X' THEN partnerISO ELSE reporterISO END AS importer_iso,
               cmdCode AS cmd_code, flowCode, primaryValue AS v
        FROM current_trade WHERE reporterISO <> partnerISO)
  GROUP BY ALL),
gaps AS (SELECT *, abs(ln(value_exp / value_imp)) AS gap FROM declared WHERE value_exp > 0 AND value_imp > 0),
exporters AS (SELECT exporter_iso, avg(gap) AS exp_error FROM gaps GROUP BY ALL),
importers AS (SELECT importer_iso, avg(gap) AS imp_error FROM gaps GROUP BY ALL),
reconciled AS (
  SELECT period, exporter_iso, importer_iso, cmd_code, value_exp, value_imp,
         CASE WHEN value_exp > 0 AND value_imp > 0 THEN
                CASE WHEN exp_error + imp_error = 0 THEN value_exp
                     ELSE (value_exp * imp_error + value_imp * exp_error) / (exp_error + imp_error) END
              ELSE greatest(value_exp, value_imp) END AS value
  FROM declared LEFT JOIN exporters USING (exporter_iso) LEFT JOIN importers USING (importer_iso))"""

RECONCILED_FLOWS_SQL = f"WITH {_RECONCILED} SELECT * FROM reconciled"

_MATRIX = f"""{_RECONCILED},
produced AS (
  SELECT area_code_iso3 AS iso, year AS period, heading,
         coalesce(sum(value) FILTER (WHERE element_code = '5516'), 0) - coalesce(sum(value) FILTER (WHERE element_code = '5916'), 0) AS quantity
  FROM (SELECT DISTINCT * FROM forestry_stats WHERE area_code_iso3 IS NOT NULL AND year <= '2023') JOIN item_products USING (item_code)
  GROUP BY ALL),
prices AS (
  SELECT period, substr(cmdCode, 1, 4) AS heading, sum(primaryValue) / sum(altQty) AS price
  FROM customs_reports
  WHERE flowCode = 'X' AND altQtyUnitAbbr = 'm³' AND altQty > 0 AND primaryValue IS NOT NULL
  GROUP BY ALL),
matrix AS (
  SELECT period, substr(cmd_code, 1, 4) AS heading, exporter_iso, importer_iso, sum(value) AS value
  FROM reconciled WHERE substr(cmd_code, 1, 4) IN (SELECT heading FROM item_products) GROUP BY ALL
  UNION ALL
  SELECT period, heading, iso, iso, quantity * price FROM produced JOIN prices USING (period, heading) WHERE quantity * price > 0)"""

TRADE_MATRIX_WITH_DOMESTIC_FLOWS_SQL = f"WITH {_MATRIX} SELECT * FROM matrix"

WORKAROUND_SIGNALS_SQL = f"""WITH {scope()},
{_MATRIX},
laws AS (SELECT due_diligence_policy AS law, min(year_implementation) AS first_year FROM scope GROUP BY ALL HAVING first_year IS NOT NULL),
members AS (SELECT DISTINCT due_diligence_policy AS law, reporter_iso AS iso FROM scope WHERE due_diligence_policy IN (SELECT law FROM laws)),
products AS (SELECT DISTINCT due_diligence_policy AS law, code FROM scope WHERE due_diligence_policy IN (SELECT law FROM laws)),
flows AS (
  SELECT l.law, f.exporter_iso, CASE WHEN f.period < l.first_year THEN 'before' ELSE 'after' END AS phase, f.cmd_code, f.value,
         EXISTS (SELECT 1 FROM members m WHERE m.law = l.law AND m.iso = f.importer_iso) AS to_member,
         EXISTS (SELECT 1 FROM products p WHERE p.law = l.law AND p.code = f.cmd_code) AS covered
  FROM reconciled f CROSS JOIN laws l
  WHERE f.cmd_code IN (SELECT code FROM products)
    AND NOT EXISTS (SELECT 1 FROM members m WHERE m.law = l.law AND m.iso = f.exporter_iso)),
home AS (
  SELECT l.law, t.exporter_iso, CASE WHEN t.period < l.first_year THEN 'before' ELSE 'after' END AS phase,
         sum(value) FILTER (WHERE exporter_iso = importer_iso) / nullif(sum(value), 0) AS home_share
  FROM matrix t CROSS JOIN laws l GROUP BY ALL)
SELECT law AS due_diligence_policy, exporter_iso, phase,
       coalesce(sum(value) FILTER (WHERE to_member AND covered), 0) / nullif(sum(value) FILTER (WHERE to_member), 0) AS covered_share,
       coalesce(sum(value) FILTER (WHERE to_member AND covered), 0) / nullif(sum(value) FILTER (WHERE covered), 0) AS member_share,
       coalesce(sum(value) FILTER (WHERE to_member AND starts_with(cmd_code, '4403')), 0)
         / nullif(sum(value) FILTER (WHERE to_member), 0) AS rough_share,
       any_value(home_share) AS home_share
FROM flows LEFT JOIN home USING (law, exporter_iso, phase)
GROUP BY ALL"""

_KEY = "extract, period, reporterCode, flowCode, partnerCode, cmdCode"

REPORT_VERSION_HISTORY_SQL = f"""WITH landings AS (
  SELECT {_KEY}, landed_at, netWgt, primaryValue FROM customs_reports
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, landed_at ORDER BY batch DESC) = 1),
steps AS (
  SELECT *, row_number() OVER w AS landing, lag(netWgt) OVER w AS old_weight, lag(primaryValue) OVER w AS old_value
  FROM landings WINDOW w AS (PARTITION BY {_KEY} ORDER BY landed_at))
SELECT {_KEY}, row_number() OVER v AS version, landed_at AS valid_from, lead(landed_at) OVER v AS valid_to, netWgt, primaryValue
FROM steps WHERE landing = 1 OR netWgt IS DISTINCT FROM old_weight OR primaryValue IS DISTINCT FROM old_value
WINDOW v AS (PARTITION BY {_KEY} ORDER BY landed_at)"""

EXPECTED_FINAL_REPORTS_SQL = f"""WITH first_landings AS (
  SELECT extract, period, year(min(landed_at)) AS y FROM customs_reports GROUP BY {_KEY}),
last AS (SELECT year(max(landed_at)) - 1 AS y FROM customs_reports),
periods AS (SELECT DISTINCT extract, period, CAST(period AS INTEGER) AS p, last.y AS l FROM first_landings, last WHERE CAST(period AS INTEGER) <= last.y),
triangle AS (
  SELECT extract, period, p, l, a, (SELECT count(*) FROM first_landings f WHERE f.extract = t.extract AND f.period = t.period AND f.y <= p + a) AS n
  FROM (SELECT *, unnest(range(0, l - p + 1)) AS a FROM periods) t),
growth AS (
  SELECT b.extract, b.a, sum(n.n) / nullif(sum(b.n), 0) AS factor
  FROM triangle b JOIN triangle n ON n.extract = b.extract AND n.period = b.period AND n.a = b.a + 1 GROUP BY ALL),
expected AS (
  SELECT t.extract, t.period, t.n AS landed,
         t.n * coalesce((SELECT CASE WHEN count(*) = count(factor) THEN product(factor) END FROM growth g WHERE g.extract = t.extract AND g.a >= t.a HAVING count(*) > 0), CASE WHEN t.a >= (SELECT max(a) FROM triangle m WHERE m.extract = t.extract) THEN 1 END) AS expected
  FROM triangle t WHERE t.a = t.l - t.p)
SELECT extract, period, landed, expected, landed / nullif(expected, 0) AS completeness FROM expected"""
