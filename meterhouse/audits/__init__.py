"""Data quality audits: rejected rows and their reasons, distribution drift and amount anomalies."""
