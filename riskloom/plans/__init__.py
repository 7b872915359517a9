"""Batch jobs. Each reads from input paths and writes to an output directory."""
