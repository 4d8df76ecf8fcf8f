"""Booking and sales performance: headline KPIs, salon cards and market comparisons."""
