"""Additional reports, estimates and models built on the rental data."""
