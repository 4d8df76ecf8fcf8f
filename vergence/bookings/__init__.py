"""Eye-exam booking analytics: patterns, client journeys, salon openings and capacity."""
