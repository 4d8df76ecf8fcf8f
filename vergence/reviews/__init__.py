"""Analytics on public salon reviews: ratings, trends and complaint topics."""
