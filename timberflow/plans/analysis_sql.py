"""Reference statements (DuckDB) of the network jobs in :mod:`timberflow.plans.analysis`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import MIRROR, clean, sides

TRADE_COMPONENTS_SQL = f"""WITH RECURSIVE {clean()},
{sides()},
{MIRROR},
edges AS (
  SELECT DISTINCT period, exporter_iso AS a, importer_iso AS b FROM mirror
  WHERE starts_with(cmd_code, '4403') AND has_exp AND has_imp
  UNION SELECT DISTINCT period, importer_iso, exporter_iso FROM mirror
  WHERE starts_with(cmd_code, '4403') AND has_exp AND has_imp),
walk(period, iso, reach) AS (
  SELECT period, a, a FROM edges
  UNION
  SELECT w.period, w.iso, e.b FROM walk w JOIN edges e ON e.period = w.period AND e.a = w.reach),
labels AS (SELECT period, iso, min(reach) AS component FROM walk GROUP BY ALL)
SELECT period, iso, component, count(*) OVER (PARTITION BY period, component) AS size FROM labels"""

TRADE_NETWORK_RANK_SQL = f"""WITH RECURSIVE {clean()},
{sides()},
{MIRROR},
edges AS (
  SELECT period, exporter_iso AS src, importer_iso AS dst,
         sum(coalesce(primary_value_imp, primary_value_exp, 0)) AS w
  FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY ALL HAVING sum(coalesce(primary_value_imp, primary_value_exp, 0)) > 0),
nodes AS (SELECT DISTINCT period, src AS iso FROM edges UNION SELECT DISTINCT period, dst FROM edges),
sizes AS (SELECT period, count(*) AS n FROM nodes GROUP BY period),
outw AS (SELECT period, src, sum(w) AS ow FROM edges GROUP BY ALL),
links AS (SELECT e.period, e.src, e.dst, e.w / o.ow AS p FROM edges e JOIN outw o USING (period, src)),
power(it, period, iso, rank) AS (
  SELECT 0, nd.period, nd.iso, 1.0 / s.n FROM nodes nd JOIN sizes s USING (period)
  UNION ALL
  SELECT it + 1, period, iso, new_rank FROM (
    SELECT pw.it, nd.period, nd.iso,
           0.15 / s.n + 0.85 * (
             coalesce((SELECT sum(p2.rank * l.p) FROM power p2 JOIN links l ON l.period = p2.period AND l.src = p2.iso
                       WHERE p2.it = pw.it AND l.dst = nd.iso AND l.period = nd.period), 0)
             + coalesce((SELECT sum(p3.rank) FROM power p3 WHERE p3.it = pw.it AND p3.period = nd.period
                         AND p3.iso NOT IN (SELECT src FROM outw o WHERE o.period = nd.period)), 0) / s.n) AS new_rank
    FROM (SELECT DISTINCT it FROM power) pw, nodes nd JOIN sizes s USING (period)
    WHERE pw.it < 300))
SELECT period, iso, rank FROM power WHERE it = 300"""
