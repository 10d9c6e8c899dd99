"""Whole jobs: loads, merges and exports, and jobs run against a folder of tables."""
