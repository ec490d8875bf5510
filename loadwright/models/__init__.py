"""Models trained on the loaded tables. Each is trained only on data before its cutoff."""
