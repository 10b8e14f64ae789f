"""Web archives (WARC 1.1): writing pages, reading records, and assembling them into captures."""

from tidemill.llm.warc.captures import assemble_captures, field, with_originals
from tidemill.llm.warc.reading import read_records
from tidemill.llm.warc.writing import PAGE_ID_FIELD, write_pages

__all__ = [
    "PAGE_ID_FIELD",
    "assemble_captures",
    "field",
    "read_records",
    "with_originals",
    "write_pages",
]
