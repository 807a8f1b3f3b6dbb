"""Readers, state-table store and text sink."""
