"""Reports on orders and the customers who place them."""
