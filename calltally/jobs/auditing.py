"""Audit the loaded fact table against its source versions in staging."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from calltally.plans.controls import dedup_integrity
from calltally.plans.reconciliation import audit_fact
from calltally.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

AUDIT_FINDINGS = Table("audit_findings")
AUDIT_INTEGRITY = Table("audit_integrity")


@dataclass(frozen=True)
class AuditResult:
    """One finding per failing call, plus the table's row count, distinct call count and integrity status."""

    findings: DataFrame
    integrity: Row


def audit(warehouse: Warehouse, fact: DataFrame, staging: DataFrame) -> AuditResult:
    """Audit a fact table without modifying it, and write the results to the warehouse.

    Corrections applied directly to the fact table bypass staging, so they are reported as findings.
    """
    with warehouse.transaction() as txn:
        txn.replace_all(
            {
                AUDIT_FINDINGS: audit_fact(fact, staging),
                AUDIT_INTEGRITY: dedup_integrity(fact),
            }
        )
    integrity = txn.read(AUDIT_INTEGRITY).first()
    log.info("The fact table has %d rows for %d calls: %s", *integrity)
    return AuditResult(txn.read(AUDIT_FINDINGS), integrity)
