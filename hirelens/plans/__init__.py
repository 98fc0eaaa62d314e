"""Runnable jobs: each loads its tables from a folder and runs one operator or pipeline."""
