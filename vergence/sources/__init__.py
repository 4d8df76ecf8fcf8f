"""Readers that load source tables, spreadsheets, exports and feeds with explicit schemas."""
