"""Detect and redact personally identifiable information (PII) using only SQL expressions."""
