"""Repair and maintenance jobs for the log and the mart.

Each job identifies the affected partitions and rewrites only those. An interrupted job loses no
rows and can be rerun to completion.
"""
