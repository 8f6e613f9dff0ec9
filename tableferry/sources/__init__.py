"""Storage I/O: readers, file listings, working directories and persisted tables."""
