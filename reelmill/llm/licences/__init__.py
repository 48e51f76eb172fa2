"""Detect licence notices in documents."""
