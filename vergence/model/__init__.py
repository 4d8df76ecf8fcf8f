"""Domain model: business definitions of bookings, sales, customer types and markets."""
