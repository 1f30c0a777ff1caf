"""KPI load guarded by the data quality gate."""

from __future__ import annotations

from datetime import datetime

from sillon.plans.kpi.load import KpiTargets, LoadReport, run_daily_load
from sillon.plans.quality.audit import AuditResult, run_nightly_audit
from sillon.sources.tables import IncrementalSource, Table


def run_gated_load(
    farm: IncrementalSource,
    market: IncrementalSource,
    audit_table: Table,
    targets: KpiTargets,
    run_ts: datetime,
    **load_options,
) -> tuple[AuditResult, LoadReport | None]:
    """Audit the sources and load them only if no error check fails. A blocked load leaves the targets unchanged."""
    audit_result = run_nightly_audit(
        farm, market, audit_table, run_ts, fail_on_error=False
    )
    if not audit_result.passed:
        return audit_result, None
    return audit_result, run_daily_load(farm, market, targets, run_ts, **load_options)
