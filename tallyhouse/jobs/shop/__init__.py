"""Jobs that process users, orders, order items and products."""
