"""Reference statements (DuckDB) of the panel jobs in :mod:`timberflow.plans.panels`."""

from __future__ import annotations

from timberflow.plans.sql_fragments import clean, cuts, panel, scope, trimmed

_TRIM_WITH = f"WITH {clean('due_diligence', ('M',), 'imp')},\n{cuts('imp')},\n{trimmed('imp')}"
_PANEL_COLUMNS = (
    "period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, parent_code, "
    "net_wgt, primary_value"
)

LOW_TAIL_CUTS_SQL = f"WITH {clean('due_diligence', ('M',), 'imp')},\n{cuts('imp')} SELECT * FROM cuts"

TRIM_LOW_OUTLIERS_SQL = _TRIM_WITH + " SELECT * FROM trimmed"

ATTACH_PARENT_SQL = f"WITH {panel()} SELECT * FROM panel_parent"

POLICY_FLAG_SQL = f"WITH {panel()} SELECT * FROM panel"

POLICY_PANEL_SQL = POLICY_FLAG_SQL

PARTITIONED_PANEL_WRITE_SQL = POLICY_FLAG_SQL

PLACEBO_PANEL_SQL = f"WITH {panel('placebo', placebo=True)} SELECT * FROM panel"

POLICY_FLAG_SINCE_SQL = f"""WITH {panel()},
firsts AS (SELECT reporter_iso, code, min(year_implementation) AS first_year FROM panel_scope GROUP BY ALL)
SELECT a.*, CASE WHEN f.first_year IS NOT NULL AND a.period >= f.first_year THEN 1 ELSE 0 END AS policy
FROM panel_parent a LEFT JOIN firsts f ON f.reporter_iso = a.reporter_iso AND f.code = a.cmd_code"""

POLICY_FLAG_DEDUP_SQL = f"""WITH {panel()},
marks AS (SELECT DISTINCT reporter_iso, year_implementation, code FROM panel_scope)
SELECT a.*, CASE WHEN s.reporter_iso IS NULL THEN 0 ELSE 1 END AS policy
FROM panel_parent a LEFT JOIN marks s
  ON s.reporter_iso = a.reporter_iso AND s.year_implementation = a.period AND s.code = a.cmd_code"""

PANEL_PREVIEW_SQL = f"""WITH {panel()}
SELECT CAST(row_number() OVER (ORDER BY period NULLS FIRST, reporter_iso NULLS FIRST, partner_iso NULLS FIRST,
         cmd_code NULLS FIRST, primary_value NULLS FIRST, reporter_desc NULLS FIRST, flow_code NULLS FIRST,
         partner_desc NULLS FIRST, parent_code NULLS FIRST, net_wgt NULLS FIRST, policy NULLS FIRST) AS INTEGER) AS row_no,
       *
FROM panel
ORDER BY row_no LIMIT 5"""

PANEL_ANNUAL_TOTALS_SQL = f"""WITH {panel(name='reg')},
{panel('placebo', placebo=True, name='pla')},
both_panels AS (SELECT 'regulated' AS panel, * FROM reg UNION ALL SELECT 'placebo', * FROM pla)
SELECT panel, reporter_iso, period, policy, count(*) AS rows, sum(net_wgt) AS net_wgt,
       sum(primary_value) AS primary_value
FROM both_panels GROUP BY ALL"""

STACKED_DID_PANEL_SQL = f"""WITH {panel(name='reg')},
{panel('placebo', placebo=True, name='pla')},
firsts AS (SELECT reporter_iso, min(CAST(year_implementation AS INTEGER)) AS first_year FROM reg_scope GROUP BY ALL),
both_panels AS (SELECT *, 1 AS treated FROM reg UNION ALL SELECT *, 0 FROM pla)
SELECT period, b.reporter_iso, partner_iso, cmd_code, parent_code, net_wgt, primary_value, policy,
       CAST(treated AS INTEGER) AS treated, CAST(first_year AS INTEGER) AS first_year,
       CAST(CASE WHEN first_year IS NOT NULL AND CAST(period AS INTEGER) >= first_year THEN 1 ELSE 0 END AS INTEGER) AS post,
       CASE WHEN primary_value > 0 THEN ln(primary_value) END AS log_value
FROM both_panels b LEFT JOIN firsts f ON f.reporter_iso = b.reporter_iso"""

PRE_POST_POLICY_SUMMARY_SQL = f"""{_TRIM_WITH},
{scope()},
starts AS (SELECT due_diligence_policy, min(CAST(year_implementation AS INTEGER)) AS y FROM scope GROUP BY ALL),
membership AS (SELECT DISTINCT due_diligence_policy, reporter_iso, code FROM scope),
rows AS (SELECT t.*, mb.due_diligence_policy, s.y FROM trimmed t
         JOIN membership mb ON mb.reporter_iso = t.reporter_iso AND mb.code = t.cmd_code
         JOIN starts s ON s.due_diligence_policy = mb.due_diligence_policy)
SELECT due_diligence_policy, CASE WHEN CAST(period AS INTEGER) < y THEN 'before' ELSE 'after' END AS phase,
       count(DISTINCT period) AS years, sum(primary_value) AS total_value,
       sum(primary_value) / count(DISTINCT period) AS mean_yearly_value
FROM rows GROUP BY ALL"""

REGULATED_IMPORT_GROWTH_SQL = f"""{_TRIM_WITH},
yearly AS (SELECT reporter_iso, period, coalesce(sum(primary_value), 0) AS value FROM trimmed GROUP BY ALL)
SELECT a.reporter_iso, a.period, a.value, b.value AS prev_value,
       CASE WHEN b.value IS NULL OR b.value = 0 THEN NULL ELSE a.value / b.value - 1 END AS growth
FROM yearly a LEFT JOIN yearly b
  ON b.reporter_iso = a.reporter_iso AND CAST(b.period AS INTEGER) = CAST(a.period AS INTEGER) - 1"""

SCOPE_TRADE_SHARE_SQL = f"""WITH {clean('due_diligence', ('M',), 'imp')},
{scope()},
covered AS (SELECT DISTINCT reporter_iso, code FROM scope),
rows AS (SELECT i.*, c.code IS NOT NULL AS is_covered FROM imp i
         LEFT JOIN covered c ON c.reporter_iso = i.reporter_iso AND c.code = i.cmd_code
         WHERE starts_with(i.cmd_code, '44') AND i.reporter_iso IN (SELECT reporter_iso FROM scope))
SELECT reporter_iso, period, coalesce(sum(primary_value), 0) AS total_value,
       coalesce(sum(primary_value) FILTER (WHERE is_covered), 0) AS covered_value,
       CASE WHEN coalesce(sum(primary_value), 0) = 0 THEN NULL
            ELSE coalesce(sum(primary_value) FILTER (WHERE is_covered), 0) / sum(primary_value) END AS share
FROM rows GROUP BY ALL"""

_LAWS = ("clean_wood_act", "concordia_timber", "forest_legality_act", "illegal_harvest_prohibition",
         "timber_sustainability_act")


def _exposure_flag(side: str, law: str) -> str:
    iso = "reporter_iso" if side == "reporter" else "partner_iso"
    return (
        f"CAST(CASE WHEN EXISTS (SELECT 1 FROM law_members l WHERE l.law = '{law}' AND l.iso = c.{iso} "
        f"AND CAST(c.period AS INTEGER) >= l.year) THEN 1 ELSE 0 END AS INTEGER) AS {side}_{law}"
    )


POLICY_EXPOSURE_SQL = (
    f"WITH {clean()} SELECT c.*, "
    + ", ".join([_exposure_flag("reporter", law) for law in _LAWS] + [_exposure_flag("partner", law) for law in _LAWS])
    + " FROM clean c"
)

CLEANING_AUDIT_SQL = f"""WITH tagged AS (
  SELECT extract, period, reporterISO AS reporter_iso, reporterDesc AS reporter_desc, flowCode AS flow_code,
         partnerISO AS partner_iso, partnerDesc AS partner_desc, cmdCode AS cmd_code, netWgt AS net_wgt,
         primaryValue AS primary_value,
         CASE WHEN NOT coalesce(period <= '2023', FALSE) THEN 'cutoff'
              WHEN NOT coalesce(flowCode IN ('M'), FALSE) THEN 'flow'
              WHEN NOT coalesce(NOT regexp_matches(reporterISO, 'XX|_X|[0-9]')
                                AND NOT regexp_matches(partnerISO, 'XX|_X|[0-9]'), FALSE) THEN 'non_country'
              WHEN NOT coalesce(reporterDesc <> partnerDesc, FALSE) THEN 'self_trade' END AS rule
  FROM customs_reports),
survivors AS (SELECT * EXCLUDE (rule) FROM tagged WHERE rule IS NULL),
dist AS (SELECT DISTINCT * FROM survivors),
vals AS (SELECT extract, 'net_wgt' AS measure, net_wgt AS v FROM dist WHERE net_wgt IS NOT NULL
         UNION ALL SELECT extract, 'primary_value', primary_value FROM dist WHERE primary_value IS NOT NULL),
ranked AS (SELECT extract, measure, v, row_number() OVER (PARTITION BY extract, measure ORDER BY v) - 1 AS pos,
                  count(*) OVER (PARTITION BY extract, measure) AS n FROM vals),
cuts AS (SELECT extract, max(v) FILTER (WHERE measure = 'net_wgt' AND pos = floor((n - 1) * 0.05::DOUBLE + 0.5)) AS cw,
                max(v) FILTER (WHERE measure = 'primary_value' AND pos = floor((n - 1) * 0.05::DOUBLE + 0.5)) AS cv
         FROM ranked GROUP BY extract),
trimmed AS (SELECT d.extract, count(*) AS n FROM dist d LEFT JOIN cuts c USING (extract)
            WHERE (d.net_wgt IS NULL OR c.cw IS NULL OR d.net_wgt > c.cw)
              AND (d.primary_value IS NULL OR c.cv IS NULL OR d.primary_value > c.cv) GROUP BY d.extract),
extracts AS (SELECT extract, count(*) AS total FROM customs_reports GROUP BY extract),
rules AS (SELECT * FROM (VALUES ('cutoff', 1), ('flow', 2), ('non_country', 3), ('self_trade', 4),
                                ('duplicate', 5), ('trim', 6)) r(rule, ord)),
removed AS (
  SELECT e.extract, r.rule, r.ord,
    CASE r.rule
      WHEN 'duplicate' THEN (SELECT count(*) FROM survivors s WHERE s.extract = e.extract)
                          - (SELECT count(*) FROM dist d WHERE d.extract = e.extract)
      WHEN 'trim' THEN (SELECT count(*) FROM dist d WHERE d.extract = e.extract)
                     - coalesce((SELECT n FROM trimmed t WHERE t.extract = e.extract), 0)
      ELSE (SELECT count(*) FROM tagged t WHERE t.extract = e.extract AND t.rule = r.rule) END AS removed,
    e.total
  FROM extracts e CROSS JOIN rules r)
SELECT extract, rule, CAST(removed AS BIGINT) AS removed,
       CAST(total - sum(removed) OVER (PARTITION BY extract ORDER BY ord) AS BIGINT) AS remaining
FROM removed"""
