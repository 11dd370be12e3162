"""Native column expressions (no UDFs) for arithmetic, dates, text and ordering rules."""
