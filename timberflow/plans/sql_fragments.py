"""Reusable SQL fragments (DuckDB dialect) for the reference statements of the jobs.

The reference statements restate what each job returns in plain SQL over
views named after the landed tables; tests run them on DuckDB and compare
with the Spark jobs. Each fragment is one common table expression.
"""

from __future__ import annotations

NON_COUNTRY = "XX|_X|[0-9]"


def clean(
    extract: str = "due_diligence", flows: tuple[str, ...] = ("X", "M"), name: str = "clean",
    source: str = "customs_reports",
) -> str:
    """Cleaned trade records of one extract."""
    flow_list = ", ".join(f"'{f}'" for f in flows)
    return f"""{name} AS (
  SELECT DISTINCT period, reporterISO AS reporter_iso, reporterDesc AS reporter_desc,
         flowCode AS flow_code, partnerISO AS partner_iso, partnerDesc AS partner_desc,
         cmdCode AS cmd_code, netWgt AS net_wgt, primaryValue AS primary_value
  FROM {source}
  WHERE extract = '{extract}' AND period <= '2023' AND flowCode IN ({flow_list})
    AND NOT regexp_matches(reporterISO, '{NON_COUNTRY}')
    AND NOT regexp_matches(partnerISO, '{NON_COUNTRY}')
    AND reporterDesc <> partnerDesc)"""


def sides(source: str = "clean") -> str:
    """Export side ``x`` and import side ``m`` oriented as exporter -> importer."""
    return f"""x AS (
  SELECT period, reporter_iso AS exporter_iso, reporter_desc AS exporter_desc,
         partner_iso AS importer_iso, partner_desc AS importer_desc, cmd_code,
         net_wgt AS net_wgt_exp, primary_value AS primary_value_exp, TRUE AS has_exp
  FROM {source} WHERE flow_code = 'X'),
m AS (
  SELECT period, partner_iso AS exporter_iso, partner_desc AS exporter_desc,
         reporter_iso AS importer_iso, reporter_desc AS importer_desc, cmd_code,
         net_wgt AS net_wgt_imp, primary_value AS primary_value_imp, TRUE AS has_imp
  FROM {source} WHERE flow_code = 'M')"""


MIRROR = """mirror AS (
  SELECT period, exporter_iso, exporter_desc, importer_iso, importer_desc, cmd_code,
         net_wgt_exp, primary_value_exp, net_wgt_imp, primary_value_imp,
         coalesce(has_exp, FALSE) AS has_exp, coalesce(has_imp, FALSE) AS has_imp
  FROM x FULL JOIN m USING (period, exporter_iso, exporter_desc, importer_iso, importer_desc, cmd_code))"""

MIRROR_COLUMNS = (
    "period, exporter_iso, exporter_desc, importer_iso, importer_desc, cmd_code, "
    "net_wgt_exp, primary_value_exp, net_wgt_imp, primary_value_imp"
)


def score(e: str = "primary_value_exp", i: str = "primary_value_imp", on_zero: str = "'NaN'::DOUBLE") -> str:
    e0, i0 = f"coalesce({e}, 0)", f"coalesce({i}, 0)"
    return f"CASE WHEN {e0} + {i0} = 0 THEN {on_zero} ELSE ({e0} - {i0}) / ({e0} + {i0}) END"


def scope(codes: str = "due_diligence_codes", placebo: bool = False, name: str = "scope") -> str:
    """HS6 rows of a code list and the member-level scope table built from them."""
    if placebo:
        hs6 = f"""SELECT d.country, d.due_diligence_policy, d.year_signature, d.year_implementation,
         d.classification, h.code, h.parent_code, h.level
  FROM {codes} d JOIN hs_catalogue h ON h.classification = d.classification AND h.parent_code = d.code
  WHERE d.level = '4' AND d.parent_code IN ('06', '07', '08', '09', '10', '11')"""
    else:
        hs6 = f"""SELECT country, due_diligence_policy, year_signature, year_implementation,
         classification, code, parent_code, level
  FROM {codes} WHERE level = '6'
  UNION ALL
  SELECT d.country, d.due_diligence_policy, d.year_signature, d.year_implementation,
         d.classification, h.code, h.parent_code, h.level
  FROM {codes} d JOIN hs_catalogue h ON h.classification = d.classification AND h.parent_code = d.code
  WHERE d.level = '4'"""
    return f"""{name}_hs6 AS ({hs6}),
{name}_laws AS (SELECT DISTINCT country, due_diligence_policy FROM {codes}),
{name}_members AS (
  SELECT mb.reporter_desc, mb.reporter_iso,
         coalesce(l.due_diligence_policy, 'Concordia Timber Regulation') AS due_diligence_policy
  FROM policy_members mb LEFT JOIN {name}_laws l ON l.country = mb.reporter_desc),
{name} AS (
  SELECT mb.reporter_iso, mb.reporter_desc, h.due_diligence_policy, h.year_signature,
         h.year_implementation, h.classification, h.code, h.parent_code
  FROM {name}_members mb JOIN {name}_hs6 h ON h.due_diligence_policy = mb.due_diligence_policy)"""


def cuts(source: str, name: str = "cuts", q: float = 0.05) -> str:
    """Exact nearest-rank cuts of both measures of ``source``."""
    return f"""{name}_vals AS (
  SELECT 'net_wgt' AS measure, net_wgt AS v FROM {source} WHERE net_wgt IS NOT NULL
  UNION ALL SELECT 'primary_value', primary_value FROM {source} WHERE primary_value IS NOT NULL),
{name}_ranked AS (
  SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY v) - 1 AS pos,
         count(*) OVER (PARTITION BY measure) AS n
  FROM {name}_vals),
{name} AS (
  SELECT ms.measure, CAST(coalesce(max(r.n), 0) AS BIGINT) AS n,
         max(CASE WHEN r.pos = floor((r.n - 1) * {q}::DOUBLE + 0.5) THEN r.v END) AS cut
  FROM (VALUES ('net_wgt'), ('primary_value')) ms(measure)
  LEFT JOIN {name}_ranked r ON r.measure = ms.measure
  GROUP BY ms.measure)"""


def trimmed(source: str, cuts_name: str = "cuts", name: str = "trimmed") -> str:
    return f"""{name} AS (
  SELECT s.* FROM {source} s,
    (SELECT max(CASE WHEN measure = 'net_wgt' THEN cut END) AS cw,
            max(CASE WHEN measure = 'primary_value' THEN cut END) AS cv FROM {cuts_name}) c
  WHERE (s.net_wgt IS NULL OR c.cw IS NULL OR s.net_wgt > c.cw)
    AND (s.primary_value IS NULL OR c.cv IS NULL OR s.primary_value > c.cv))"""


def panel(extract: str = "due_diligence", placebo: bool = False, name: str = "panel") -> str:
    """Cleaned, trimmed imports with parent heading and exact-year policy flag."""
    codes = "placebo_codes" if placebo else "due_diligence_codes"
    return ",\n".join(
        [
            clean(extract, ("M",), f"{name}_clean"),
            cuts(f"{name}_clean", f"{name}_cuts"),
            trimmed(f"{name}_clean", f"{name}_cuts", f"{name}_trimmed"),
            scope(codes, placebo, f"{name}_scope"),
            f"""{name}_parent AS (
  SELECT t.period, t.reporter_iso, t.reporter_desc, t.flow_code, t.partner_iso, t.partner_desc,
         t.cmd_code, p.parent_code, t.net_wgt, t.primary_value
  FROM {name}_trimmed t
  LEFT JOIN (SELECT DISTINCT code, parent_code FROM {name}_scope) p ON p.code = t.cmd_code)""",
            f"""{name} AS (
  SELECT a.*, CASE WHEN s.reporter_iso IS NULL THEN 0 ELSE 1 END AS policy
  FROM {name}_parent a
  LEFT JOIN (SELECT reporter_iso, year_implementation, code FROM {name}_scope) s
    ON s.reporter_iso = a.reporter_iso AND s.year_implementation = a.period AND s.code = a.cmd_code)""",
        ]
    )


def latest(name: str = "latest") -> str:
    """Current version of every report: greatest landed_at, then batch."""
    return f"""{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY extract, period, reporterCode, flowCode, partnerCode, cmdCode
      ORDER BY landed_at DESC, batch DESC) AS _rn
    FROM customs_reports) WHERE _rn = 1)"""
