"""Target maintenance jobs: keyed writes, store openings, purges and summary refreshes."""
