"""Data quality audits: range checks, reconciliation, coverage and anomaly detection."""
