"""Models that estimate missing order form inputs: future demand, starter quantities and classes."""
