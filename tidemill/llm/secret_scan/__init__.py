"""Secret detection and redaction: a broad regex finds candidates, a random forest scores them."""

from tidemill.llm.secret_scan.forest import Forest, train_forest
from tidemill.llm.secret_scan.scan import (
    MARKER,
    list_findings,
    redact_secrets,
    scan_documents,
)
from tidemill.llm.secret_scan.starter_findings import starter_findings

__all__ = [
    "MARKER",
    "Forest",
    "list_findings",
    "redact_secrets",
    "scan_documents",
    "starter_findings",
    "train_forest",
]
