"""Pipelines built from operators: the replenishment dataflow and batch jobs that write results."""
