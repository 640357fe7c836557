"""Migrate the relational source to the keyed target."""
