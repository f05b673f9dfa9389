"""Reference statements (DuckDB) of the trade jobs in :mod:`timberflow.plans.trade`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import MIRROR, MIRROR_COLUMNS, clean, score, sides

_MIRROR_WITH = f"WITH {clean()},\n{sides()},\n{MIRROR}\n"

CLEAN_TRADE_SQL = f"WITH {clean()} SELECT * FROM clean"

NORMALIZE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name AS raw_name,
       lower(replace(regexp_replace(column_name, '([a-z])([A-Z])', '\\1_\\2', 'g'), ' ', '_')) AS snake_name
FROM (DESCRIBE {t})"""
    for t in ("customs_reports", "forestry_stats")
)

ORIENTED_EXPORTS_SQL = (
    f"WITH {clean()},\n{sides()}\nSELECT period, exporter_iso, exporter_desc, importer_iso, importer_desc, "
    "cmd_code, net_wgt_exp, primary_value_exp FROM x"
)

ORIENTED_IMPORTS_SQL = (
    f"WITH {clean()},\n{sides()}\nSELECT period, exporter_iso, exporter_desc, importer_iso, importer_desc, "
    "cmd_code, net_wgt_imp, primary_value_imp FROM m"
)

MIRROR_FLOWS_SQL = _MIRROR_WITH + f"SELECT {MIRROR_COLUMNS} FROM mirror"

MIRROR_FLOWS_ISO_KEYS_SQL = f"""WITH {clean()},
{sides()},
xs AS (SELECT period, exporter_iso, importer_iso, cmd_code, sum(net_wgt_exp) AS net_wgt_exp,
              sum(primary_value_exp) AS primary_value_exp FROM x GROUP BY ALL),
ms AS (SELECT period, exporter_iso, importer_iso, cmd_code, sum(net_wgt_imp) AS net_wgt_imp,
              sum(primary_value_imp) AS primary_value_imp FROM m GROUP BY ALL)
SELECT period, exporter_iso, importer_iso, cmd_code, net_wgt_exp, primary_value_exp, net_wgt_imp,
       primary_value_imp
FROM xs FULL JOIN ms USING (period, exporter_iso, importer_iso, cmd_code)"""

MIRROR_MATCH_RATES_SQL = _MIRROR_WITH + """SELECT period,
  CASE WHEN has_exp AND has_imp THEN 'matched' WHEN has_exp THEN 'export_only' ELSE 'import_only' END AS status,
  count(*) AS rows, sum(primary_value_exp) AS value_exp, sum(primary_value_imp) AS value_imp
FROM mirror GROUP BY ALL"""

DISCREPANCY_INDEX_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, avg({score()}) AS discrepancies_index
FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso"""

DISCREPANCY_INDEX_SKIP_ZERO_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, avg({score(on_zero='NULL')}) AS discrepancies_index
FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso"""

INDEX_RANKING_SQL = _MIRROR_WITH + f""", idx AS (
  SELECT exporter_iso, avg({score()}) AS discrepancies_index
  FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso)
SELECT CAST(row_number() OVER (ORDER BY isnan(discrepancies_index) DESC, discrepancies_index DESC, exporter_iso) AS INTEGER) AS rank,
       exporter_iso, discrepancies_index FROM idx"""

INDEX_BY_YEAR_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, period, avg({score()}) AS discrepancies_index, count(*) AS rows
FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso, period"""

INDEX_BY_HEADING_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, substr(cmd_code, 1, 4) AS heading,
  avg({score()}) AS discrepancies_index, count(*) AS rows
FROM mirror GROUP BY ALL"""

INDEX_RATIO_OF_SUMS_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, value_exp, value_imp,
  {score('value_exp', 'value_imp', 'NULL')} AS discrepancies_index
FROM (SELECT exporter_iso, sum(coalesce(primary_value_exp, 0)) AS value_exp,
             sum(coalesce(primary_value_imp, 0)) AS value_imp
      FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY exporter_iso)"""

PAIR_DISCREPANCY_SQL = _MIRROR_WITH + f"""SELECT exporter_iso, importer_iso, value_exp, value_imp, rows, export_only, import_only,
  {score('value_exp', 'value_imp', 'NULL')} AS gap
FROM (SELECT exporter_iso, importer_iso, sum(coalesce(primary_value_exp, 0)) AS value_exp,
             sum(coalesce(primary_value_imp, 0)) AS value_imp, count(*) AS rows,
             count(*) FILTER (WHERE has_exp AND NOT has_imp) AS export_only,
             count(*) FILTER (WHERE has_imp AND NOT has_exp) AS import_only
      FROM mirror WHERE starts_with(cmd_code, '4403') GROUP BY ALL)"""

UNDERDECLARED_EXPORTS_SQL = _MIRROR_WITH + """SELECT exporter_iso, period, count(*) AS matched_flows,
  count(*) FILTER (WHERE coalesce(primary_value_exp, 0) < 0.5 * coalesce(primary_value_imp, 0)) AS underdeclared_flows,
  coalesce(sum(primary_value_exp) FILTER (WHERE coalesce(primary_value_exp, 0) < 0.5 * coalesce(primary_value_imp, 0)), 0) AS declared_value,
  coalesce(sum(primary_value_imp) FILTER (WHERE coalesce(primary_value_exp, 0) < 0.5 * coalesce(primary_value_imp, 0)), 0) AS partner_value
FROM mirror WHERE starts_with(cmd_code, '4403') AND has_exp AND has_imp GROUP BY ALL"""
