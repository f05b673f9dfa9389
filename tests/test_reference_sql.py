"""Every job with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from timberflow.plans import analysis, analysis_sql, extracts, extracts_sql, flows, flows_sql, markets, markets_sql, panels, panels_sql
from timberflow.plans import scopes, scopes_sql, trade, trade_sql

CASES = [
    ("clean_trade", trade.clean_trade, trade_sql.CLEAN_TRADE_SQL),
    ("normalize_columns", trade.normalize_columns, trade_sql.NORMALIZE_COLUMNS_SQL),
    ("oriented_exports", trade.oriented_exports, trade_sql.ORIENTED_EXPORTS_SQL),
    ("oriented_imports", trade.oriented_imports, trade_sql.ORIENTED_IMPORTS_SQL),
    ("mirror_flows", trade.mirror_flows, trade_sql.MIRROR_FLOWS_SQL),
    ("mirror_flows_iso_keys", trade.mirror_flows_iso_keys, trade_sql.MIRROR_FLOWS_ISO_KEYS_SQL),
    ("mirror_match_rates", trade.mirror_match_rates, trade_sql.MIRROR_MATCH_RATES_SQL),
    ("discrepancy_index", trade.discrepancy_index, trade_sql.DISCREPANCY_INDEX_SQL),
    ("discrepancy_index_skip_zero", trade.discrepancy_index_skip_zero, trade_sql.DISCREPANCY_INDEX_SKIP_ZERO_SQL),
    ("index_ranking", trade.index_ranking, trade_sql.INDEX_RANKING_SQL),
    ("index_by_year", trade.index_by_year, trade_sql.INDEX_BY_YEAR_SQL),
    ("index_by_heading", trade.index_by_heading, trade_sql.INDEX_BY_HEADING_SQL),
    ("index_ratio_of_sums", trade.index_ratio_of_sums, trade_sql.INDEX_RATIO_OF_SUMS_SQL),
    ("pair_discrepancy", trade.pair_discrepancy, trade_sql.PAIR_DISCREPANCY_SQL),
    ("underdeclared_exports", trade.underdeclared_exports, trade_sql.UNDERDECLARED_EXPORTS_SQL),
    ("hierarchy_expand", scopes.hierarchy_expand, scopes_sql.HIERARCHY_EXPAND_SQL),
    ("regulated_codes_hs6", scopes.regulated_codes_hs6, scopes_sql.REGULATED_CODES_HS6_SQL),
    ("placebo_codes_hs6", scopes.placebo_codes_hs6, scopes_sql.PLACEBO_CODES_HS6_SQL),
    ("member_expand", scopes.member_expand, scopes_sql.MEMBER_EXPAND_SQL),
    ("build_regulated_scope", scopes.build_regulated_scope, scopes_sql.BUILD_REGULATED_SCOPE_SQL),
    ("build_placebo_scope", scopes.build_placebo_scope, scopes_sql.BUILD_PLACEBO_SCOPE_SQL),
    ("scope_size_by_law", scopes.scope_size_by_law, scopes_sql.SCOPE_SIZE_BY_LAW_SQL),
    ("catalogue_integrity", scopes.catalogue_integrity, scopes_sql.CATALOGUE_INTEGRITY_SQL),
    ("edition_concordance", scopes.edition_concordance, scopes_sql.EDITION_CONCORDANCE_SQL),
    ("low_tail_cuts", panels.low_tail_cuts, panels_sql.LOW_TAIL_CUTS_SQL),
    ("trim_low_outliers", panels.trim_low_outliers, panels_sql.TRIM_LOW_OUTLIERS_SQL),
    ("attach_parent", panels.attach_parent, panels_sql.ATTACH_PARENT_SQL),
    ("policy_flag", panels.policy_flag, panels_sql.POLICY_FLAG_SQL),
    ("policy_flag_since", panels.policy_flag_since, panels_sql.POLICY_FLAG_SINCE_SQL),
    ("policy_flag_dedup", panels.policy_flag_dedup, panels_sql.POLICY_FLAG_DEDUP_SQL),
    ("policy_panel", panels.policy_panel, panels_sql.POLICY_PANEL_SQL),
    ("placebo_panel", panels.placebo_panel, panels_sql.PLACEBO_PANEL_SQL),
    ("panel_preview", panels.panel_preview, panels_sql.PANEL_PREVIEW_SQL),
    ("partitioned_panel_write", panels.partitioned_panel_write, panels_sql.PARTITIONED_PANEL_WRITE_SQL),
    ("panel_annual_totals", panels.panel_annual_totals, panels_sql.PANEL_ANNUAL_TOTALS_SQL),
    ("stacked_did_panel", panels.stacked_did_panel, panels_sql.STACKED_DID_PANEL_SQL),
    ("pre_post_policy_summary", panels.pre_post_policy_summary, panels_sql.PRE_POST_POLICY_SUMMARY_SQL),
    ("regulated_import_growth", panels.regulated_import_growth, panels_sql.REGULATED_IMPORT_GROWTH_SQL),
    ("scope_trade_share", panels.scope_trade_share, panels_sql.SCOPE_TRADE_SHARE_SQL),
    ("policy_exposure", panels.policy_exposure, panels_sql.POLICY_EXPOSURE_SQL),
    ("cleaning_audit", panels.cleaning_audit, panels_sql.CLEANING_AUDIT_SQL),
    ("top_partners_per_importer", markets.top_partners_per_importer, markets_sql.TOP_PARTNERS_PER_IMPORTER_SQL),
    ("top_exporters_by_product", markets.top_exporters_by_product, markets_sql.TOP_EXPORTERS_BY_PRODUCT_SQL),
    ("supplier_concentration", markets.supplier_concentration, markets_sql.SUPPLIER_CONCENTRATION_SQL),
    ("bloc_aggregate_imports", markets.bloc_aggregate_imports, markets_sql.BLOC_AGGREGATE_IMPORTS_SQL),
    ("diversion_by_market_status", markets.diversion_by_market_status, markets_sql.DIVERSION_BY_MARKET_STATUS_SQL),
    ("indirect_routes", markets.indirect_routes, markets_sql.INDIRECT_ROUTES_SQL),
    ("world_total_gap", markets.world_total_gap, markets_sql.WORLD_TOTAL_GAP_SQL),
    ("name_variant_audit", markets.name_variant_audit, markets_sql.NAME_VARIANT_AUDIT_SQL),
    ("unit_values_by_code_year", markets.unit_values_by_code_year, markets_sql.UNIT_VALUES_BY_CODE_YEAR_SQL),
    ("unit_value_outliers", markets.unit_value_outliers, markets_sql.UNIT_VALUE_OUTLIERS_SQL),
    ("latest_revision_reports", extracts.latest_revision_reports, extracts_sql.LATEST_REVISION_REPORTS_SQL),
    ("upsert_curated_reports", extracts.upsert_curated_reports, extracts_sql.UPSERT_CURATED_REPORTS_SQL),
    ("batch_audit", extracts.batch_audit, extracts_sql.BATCH_AUDIT_SQL),
    ("quarantine_invalid_reports", extracts.quarantine_invalid_reports, extracts_sql.QUARANTINE_INVALID_REPORTS_SQL),
    ("extract_shape", extracts.extract_shape, extracts_sql.EXTRACT_SHAPE_SQL),
    ("observed_domains", extracts.observed_domains, extracts_sql.OBSERVED_DOMAINS_SQL),
    ("coverage_check", extracts.coverage_check, extracts_sql.COVERAGE_CHECK_SQL),
    ("placebo_coverage_check", extracts.placebo_coverage_check, extracts_sql.PLACEBO_COVERAGE_CHECK_SQL),
    ("export_semicolon_csv", extracts.export_semicolon_csv, extracts_sql.EXPORT_SEMICOLON_CSV_SQL),
    ("mirror_flows_latest", extracts.mirror_flows_latest, extracts_sql.MIRROR_FLOWS_LATEST_SQL),
    ("revision_effect_on_index", extracts.revision_effect_on_index, extracts_sql.REVISION_EFFECT_ON_INDEX_SQL),
    ("leaf_items", extracts.leaf_items, extracts_sql.LEAF_ITEMS_SQL),
    ("trade_components", analysis.trade_components, analysis_sql.TRADE_COMPONENTS_SQL),
    ("trade_network_rank", analysis.trade_network_rank, analysis_sql.TRADE_NETWORK_RANK_SQL),
    ("forestry_coverage_check", extracts.forestry_coverage_check, extracts_sql.FORESTRY_COVERAGE_CHECK_SQL),
    ("forestry_by_element", extracts.forestry_by_element, extracts_sql.FORESTRY_BY_ELEMENT_SQL),
    ("apparent_consumption", extracts.apparent_consumption, extracts_sql.APPARENT_CONSUMPTION_SQL),
    ("forestry_customs_reconciliation", extracts.forestry_customs_reconciliation,
     extracts_sql.FORESTRY_CUSTOMS_RECONCILIATION_SQL),
    ("land_forestry_extract", extracts.land_forestry_extract, extracts_sql.LAND_FORESTRY_EXTRACT_SQL),
    ("reconciled_flows", flows.reconciled_flows, flows_sql.RECONCILED_FLOWS_SQL),
    ("trade_matrix_with_domestic_flows", flows.trade_matrix_with_domestic_flows, flows_sql.TRADE_MATRIX_WITH_DOMESTIC_FLOWS_SQL),
    ("workaround_signals", flows.workaround_signals, flows_sql.WORKAROUND_SIGNALS_SQL),
    ("report_version_history", extracts.report_version_history, flows_sql.REPORT_VERSION_HISTORY_SQL),
    ("expected_final_reports", extracts.expected_final_reports, flows_sql.EXPECTED_FINAL_REPORTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, name, job, sql):
    con = duck(folder)
    assert_same(job(spark, folder), con, sql)
