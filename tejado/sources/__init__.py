"""Readers of the stored tables and of the saved files derived from them."""
