"""Warehouse jobs: the bronze, silver and gold layers, the daily run, merges and repairs."""
