"""Data sources: stored input tables, retail chain configuration and delivered files."""
