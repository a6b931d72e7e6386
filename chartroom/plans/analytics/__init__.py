"""Analytics tables used by dashboards, and the jobs that refresh them."""
