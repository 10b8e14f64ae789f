"""License detection by matching ordered sequences of known sentences."""

from tidemill.llm.licenses.scan import scan_licenses

__all__ = ["scan_licenses"]
