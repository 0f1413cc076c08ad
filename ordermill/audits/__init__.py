"""Data quality audits for issues a single run can't detect, and worklists for manual review."""
