"""Data quality audits for rows the fact jobs reject, drop or double-count, and for discrepancies between sources."""
