"""Tables updated incrementally from streams of bookings and order lines."""
