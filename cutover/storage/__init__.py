"""Storage for intermediate results, persisted state and job outputs."""
