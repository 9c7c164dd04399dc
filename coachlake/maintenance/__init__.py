"""Appends, merges and deletes that enforce the declared constraints."""
