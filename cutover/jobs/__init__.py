"""Batch jobs that validate their input, quarantine invalid records, and write their results."""
