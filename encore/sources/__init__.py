"""Readers of the delivered tables, the landing CSV lines and the warehouse."""
