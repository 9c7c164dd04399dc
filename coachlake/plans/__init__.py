"""Resumable multi-table workflows."""
