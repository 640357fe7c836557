"""Business reports and the cross-checks that recompute them from the source."""
