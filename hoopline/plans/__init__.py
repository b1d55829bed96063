"""Batch jobs that write tables to a warehouse directory and are safe to rerun."""
