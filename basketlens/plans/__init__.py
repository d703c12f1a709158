"""Whole jobs: each function reads a folder of raw tables and returns the job's result."""
