"""Declared schemas of the landed tables.

Every reader passes one of these to Spark instead of trusting file footers or
CSV inference, so codes such as ``060110`` stay strings and extra landed
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMS_REPORTS = _struct(
    ("typeCode", S), ("freqCode", S), ("refPeriodId", I), ("refYear", I), ("refMonth", I),
    ("period", S), ("reporterCode", I), ("reporterISO", S), ("reporterDesc", S),
    ("flowCode", S), ("flowDesc", S), ("partnerCode", I), ("partnerISO", S),
    ("partnerDesc", S), ("partner2Code", I), ("classificationCode", S), ("cmdCode", S),
    ("cmdDesc", S), ("aggrLevel", I), ("customsCode", S), ("motCode", I),
    ("qtyUnitCode", I), ("qtyUnitAbbr", S), ("qty", D), ("isQtyEstimated", B),
    ("altQtyUnitAbbr", S), ("altQty", D), ("isAltQtyEstimated", B), ("netWgt", D),
    ("isNetWgtEstimated", B), ("grossWgt", D), ("isGrossWgtEstimated", B),
    ("cifvalue", D), ("fobvalue", D), ("primaryValue", D), ("legacyEstimationFlag", I),
    ("isReported", B), ("isAggregate", B), ("extract", S), ("batch", S), ("landed_at", TS),
)

# The nine report columns the trade jobs use, as landed.
TRADE_RAW = _struct(
    ("period", S), ("reporterISO", S), ("reporterDesc", S), ("flowCode", S),
    ("partnerISO", S), ("partnerDesc", S), ("cmdCode", S), ("netWgt", D), ("primaryValue", D),
)

HS_CATALOGUE = _struct(
    ("classification", S), ("code", S), ("description", S), ("parent_code", S), ("level", S),
)

# Layout shared by the regulated and the placebo code lists.
POLICY_CODES = _struct(
    ("country", S), ("due_diligence_policy", S), ("year_signature", S),
    ("year_implementation", S), ("classification", S), ("code", S), ("parent_code", S),
    ("level", S),
)

POLICY_MEMBERS = _struct(("reporter_desc", S), ("reporter_iso", S))

LAW_MEMBERS = _struct(("law", S), ("year", I), ("country", S), ("iso", S))

FORESTRY_STATS = _struct(
    ("domain_code", S), ("domain", S), ("area_code_iso3", S), ("area", S),
    ("element_code", S), ("element", S), ("item_code", S), ("item", S), ("year_code", S),
    ("year", S), ("unit", S), ("value", D), ("flag", S), ("flag_description", S),
)

FORESTRY_PARAMS = _struct(("par", S), ("code", S), ("label", S))

ITEM_PRODUCTS = _struct(("item_code", S), ("heading", S))

TABLES: dict[str, T.StructType] = {
    "customs_reports": CUSTOMS_REPORTS,
    "hs_catalogue": HS_CATALOGUE,
    "due_diligence_codes": POLICY_CODES,
    "placebo_codes": POLICY_CODES,
    "policy_members": POLICY_MEMBERS,
    "law_members": LAW_MEMBERS,
    "forestry_stats": FORESTRY_STATS,
    "forestry_params": FORESTRY_PARAMS,
    "item_products": ITEM_PRODUCTS,
}

# Output layouts that are written and read back.
SCOPE = _struct(
    ("reporter_iso", S), ("reporter_desc", S), ("due_diligence_policy", S),
    ("year_signature", S), ("year_implementation", S), ("classification", S), ("code", S),
    ("parent_code", S),
)

TRADE_BATCH = _struct(
    ("extract", S), ("batch", S), ("period", S), ("reporterISO", S), ("reporterDesc", S), ("flowCode", S),
    ("partnerISO", S), ("partnerDesc", S), ("cmdCode", S), ("netWgt", D), ("primaryValue", D),
)

CLEAN_TRADE = _struct(
    ("period", S), ("reporter_iso", S), ("reporter_desc", S), ("flow_code", S),
    ("partner_iso", S), ("partner_desc", S), ("cmd_code", S), ("net_wgt", D),
    ("primary_value", D),
)

PANEL = _struct(
    ("period", S), ("reporter_iso", S), ("reporter_desc", S), ("flow_code", S),
    ("partner_iso", S), ("partner_desc", S), ("cmd_code", S), ("parent_code", S),
    ("net_wgt", D), ("primary_value", D), ("policy", I),
)

MIRROR = _struct(
    ("period", S), ("exporter_iso", S), ("exporter_desc", S), ("importer_iso", S),
    ("importer_desc", S), ("cmd_code", S), ("net_wgt_exp", D), ("primary_value_exp", D),
    ("net_wgt_imp", D), ("primary_value_imp", D),
)

INDEX = _struct(("exporter_iso", S), ("discrepancies_index", D))

FORESTRY_EXTRACT = _struct(
    ("area_code_iso3", S), ("area", S), ("element", S), ("item_code", S), ("item", S),
    ("year", S), ("unit", S), ("value", D),
)


def all_strings(schema: T.StructType) -> T.StructType:
    """The same column names with every type replaced by string."""
    return T.StructType([T.StructField(f.name, S, True) for f in schema.fields])
