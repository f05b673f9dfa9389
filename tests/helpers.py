"""Builders of small report tables for the tests.

Every report built here is made up for the tests: the country codes are real
ISO codes only because cleaning drops codes with digits, and the weights,
values, batches and landing times are invented.
"""

from __future__ import annotations

import datetime as dt

from timberflow.sources import schemas

REPORT_DEFAULTS = {
    "typeCode": "C", "freqCode": "A", "refMonth": 52, "reporterCode": 1, "partnerCode": 2,
    "partner2Code": 0, "classificationCode": "H5", "aggrLevel": 6, "customsCode": "C00", "motCode": 0,
    "qtyUnitCode": -1, "isAggregate": False, "extract": "due_diligence",
}

_CODES: dict[str, int] = {}


def _code(iso: str | None) -> int:
    if iso is None:
        return -1
    return _CODES.setdefault(iso, len(_CODES) + 1)


def report(period, reporter, flow, partner, code, weight, value, names=None, **extra):
    """One customs report row; names default to the ISO code itself."""
    names = names or {}
    row = dict(REPORT_DEFAULTS)
    row.update(
        period=period, refYear=int(period) if period and period.isdigit() else None,
        refPeriodId=int(period) * 10000 + 101 if period and period.isdigit() else None,
        reporterISO=reporter, reporterDesc=names.get(reporter, reporter), reporterCode=_code(reporter),
        flowCode=flow, flowDesc={"X": "Export", "M": "Import"}.get(flow), partnerISO=partner,
        partnerDesc=names.get(partner, partner), partnerCode=_code(partner), cmdCode=code,
        netWgt=None if weight is None else float(weight), primaryValue=None if value is None else float(value),
        batch=f"due_diligence/{flow}/{period}/run-001", landed_at=dt.datetime(2020, 1, 1),
    )
    row.update(extra)
    return tuple(row.get(f.name) for f in schemas.CUSTOMS_REPORTS.fields)


def reports_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMS_REPORTS)
