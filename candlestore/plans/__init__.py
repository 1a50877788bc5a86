"""Batch jobs that connect operators to sources and sinks and are safe to rerun after an interruption."""
