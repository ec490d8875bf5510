"""Streaming jobs that maintain tables incrementally.

Arbitrarily late rows must still be processed, so state cannot be expired with a watermark. It is
therefore stored in partitioned tables rather than on executors, and each batch reads and rewrites
only the affected partitions.
"""
