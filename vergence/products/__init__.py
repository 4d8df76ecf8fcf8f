"""Product analytics: frame model sales, lens mix and market basket analysis."""
