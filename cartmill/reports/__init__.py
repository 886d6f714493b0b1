"""Business reports on product sales, buyers and trends."""
