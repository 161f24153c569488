"""Data quality audits of the order feed: dropped rows, join fan-out, their causes, and anomalies."""
