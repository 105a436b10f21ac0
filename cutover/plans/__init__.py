"""The plan (a template applied to a catalog), its progress and its graph representation."""
