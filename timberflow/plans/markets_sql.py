"""Reference statements (DuckDB) of the market jobs in :mod:`timberflow.plans.markets`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import MIRROR, clean, latest, sides

_MIRROR_WITH = f"WITH {clean()},\n{sides()},\n{MIRROR}"
_IMPORTS_BOTH = (
    f"{clean('due_diligence', ('M',), 'imp_reg')},\n{clean('placebo', ('M',), 'imp_pla')},\n"
    "imp_both AS (SELECT * FROM imp_reg UNION ALL SELECT * FROM imp_pla)"
)

TOP_PARTNERS_PER_IMPORTER_SQL = f"""WITH {clean('due_diligence', ('M',), 'imp')},
v AS (SELECT reporter_iso, period, partner_iso, sum(primary_value) AS value FROM imp GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY reporter_iso, period
                ORDER BY value DESC NULLS LAST, partner_iso) AS INTEGER) AS rank FROM v)
SELECT reporter_iso, period, rank, partner_iso, value FROM r WHERE rank <= 10"""

TOP_EXPORTERS_BY_PRODUCT_SQL = f"""{_MIRROR_WITH},
v AS (SELECT cmd_code, period, exporter_iso, sum(primary_value_imp) AS value FROM mirror GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cmd_code, period ORDER BY value DESC, exporter_iso) AS INTEGER) AS rank
      FROM v WHERE value IS NOT NULL)
SELECT cmd_code, period, rank, exporter_iso, value FROM r WHERE rank <= 5"""

SUPPLIER_CONCENTRATION_SQL = f"""WITH {_IMPORTS_BOTH},
v AS (SELECT reporter_iso, substr(cmd_code, 1, 4) AS heading, period, partner_iso,
             coalesce(sum(primary_value), 0) AS v FROM imp_both GROUP BY ALL),
g AS (SELECT reporter_iso, heading, period, count(*) FILTER (WHERE v > 0) AS suppliers,
             sum(v) AS total_value, sum(v * v) AS sq FROM v GROUP BY ALL)
SELECT reporter_iso, heading, period, suppliers, total_value, sq / (total_value * total_value) AS hhi
FROM g WHERE total_value > 0"""

BLOC_AGGREGATE_IMPORTS_SQL = f"""WITH {clean('due_diligence', ('M',), 'imp')},
members AS (SELECT DISTINCT iso FROM law_members WHERE law = 'concordia_timber')
SELECT period, cmd_code, partner_iso, count(DISTINCT reporter_iso) AS members, sum(net_wgt) AS net_wgt,
       sum(primary_value) AS primary_value
FROM imp WHERE reporter_iso IN (SELECT iso FROM members) AND partner_iso NOT IN (SELECT iso FROM members)
GROUP BY ALL"""

DIVERSION_BY_MARKET_STATUS_SQL = f"""{_MIRROR_WITH},
since AS (SELECT iso, min(year) AS y FROM law_members GROUP BY ALL)
SELECT exporter_iso, period,
       CASE WHEN s.y IS NOT NULL AND s.y <= CAST(period AS INTEGER) THEN 'regulated' ELSE 'unregulated' END AS market,
       count(*) AS rows, sum(coalesce(primary_value_imp, primary_value_exp, 0)) AS value
FROM mirror LEFT JOIN since s ON s.iso = importer_iso
WHERE starts_with(cmd_code, '4403') GROUP BY ALL"""

INDIRECT_ROUTES_SQL = f"""{_MIRROR_WITH},
since AS (SELECT iso, min(year) AS y FROM law_members GROUP BY ALL),
e AS (SELECT period, exporter_iso AS a, importer_iso AS b, sum(coalesce(primary_value_imp, primary_value_exp, 0)) AS v
      FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY ALL)
SELECT e1.period, e1.a AS origin, e1.b AS via, e2.b AS destination, e1.v AS value_in, e2.v AS value_out
FROM e e1 JOIN e e2 ON e2.period = e1.period AND e2.a = e1.b
LEFT JOIN since sv ON sv.iso = e1.b
LEFT JOIN since sd ON sd.iso = e2.b
WHERE NOT (sv.y IS NOT NULL AND sv.y <= CAST(e1.period AS INTEGER))
  AND sd.y IS NOT NULL AND sd.y <= CAST(e1.period AS INTEGER)
  AND e1.a <> e1.b AND e1.b <> e2.b AND e1.a <> e2.b"""

WORLD_TOTAL_GAP_SQL = f"""WITH {latest()}
SELECT extract, reporterISO, period, flowCode, cmdCode,
       sum(primaryValue) FILTER (WHERE partnerISO = 'W00') AS world_value,
       coalesce(sum(primaryValue) FILTER (WHERE partnerISO IS NOT NULL AND partnerISO <> 'W00'), 0) AS partner_sum,
       sum(primaryValue) FILTER (WHERE partnerISO = 'W00')
         - coalesce(sum(primaryValue) FILTER (WHERE partnerISO IS NOT NULL AND partnerISO <> 'W00'), 0) AS gap
FROM latest GROUP BY ALL
HAVING count(*) FILTER (WHERE partnerISO = 'W00') > 0"""

NAME_VARIANT_AUDIT_SQL = """WITH pairs AS (
  SELECT reporterISO AS iso, reporterDesc AS name FROM customs_reports
  UNION ALL SELECT partnerISO, partnerDesc FROM customs_reports),
names AS (SELECT iso, list_sort(list(DISTINCT name)) AS names FROM pairs
          WHERE iso IS NOT NULL AND name IS NOT NULL GROUP BY iso HAVING count(DISTINCT name) >= 2),
carried AS (
  SELECT iso, count(*) AS rows FROM (
    SELECT DISTINCT rid, iso FROM (
      SELECT row_number() OVER () AS rid, reporterISO, reporterDesc, partnerISO, partnerDesc FROM customs_reports) t,
      LATERAL (SELECT reporterISO AS iso WHERE reporterDesc IS NOT NULL
               UNION ALL SELECT partnerISO WHERE partnerDesc IS NOT NULL) s
    WHERE iso IS NOT NULL)
  GROUP BY iso)
SELECT n.iso, n.names, c.rows FROM names n JOIN carried c USING (iso)"""

_UNIT_VALUES = f"""{_IMPORTS_BOTH},
uv AS (SELECT *, primary_value / net_wgt AS unit_value FROM imp_both
       WHERE primary_value IS NOT NULL AND net_wgt IS NOT NULL AND net_wgt > 0),
ranked AS (SELECT cmd_code, period, unit_value,
                  row_number() OVER (PARTITION BY cmd_code, period ORDER BY unit_value) - 1 AS pos,
                  count(*) OVER (PARTITION BY cmd_code, period) AS n FROM uv),
med AS (SELECT cmd_code, period, max(n) AS n,
               max(unit_value) FILTER (WHERE pos = (n - 1) // 2) AS median_unit_value FROM ranked GROUP BY ALL)"""

UNIT_VALUES_BY_CODE_YEAR_SQL = f"WITH {_UNIT_VALUES} SELECT * FROM med"

UNIT_VALUE_OUTLIERS_SQL = f"""WITH {_UNIT_VALUES}
SELECT u.period, u.reporter_iso, u.reporter_desc, u.flow_code, u.partner_iso, u.partner_desc, u.cmd_code,
       u.net_wgt, u.primary_value, u.unit_value, m.median_unit_value, u.unit_value / m.median_unit_value AS ratio
FROM uv u JOIN med m USING (cmd_code, period)
WHERE m.median_unit_value <> 0
  AND (u.unit_value / m.median_unit_value > 5 OR u.unit_value / m.median_unit_value < 0.2)"""
