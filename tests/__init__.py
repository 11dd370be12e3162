"""Tests for depotflow, with shared synthetic retail chain data and helpers."""
