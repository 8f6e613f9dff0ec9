"""Column expressions for names, paths, timestamps, maps, JSON strings and fingerprints."""
