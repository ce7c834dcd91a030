"""Batch job entry points that read from input paths and write to output paths."""
