"""The aggregate marts and raw extracts that make up the warehouse."""
