"""Customer analytics: demographics, geography, customer value and campaign audiences."""
