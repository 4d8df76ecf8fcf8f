"""Output storage: warehouse tables, incrementally updated tables, databases and file exports."""
