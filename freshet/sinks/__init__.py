"""Atomic writes of tables and objects, safe against failures and concurrent writers."""
