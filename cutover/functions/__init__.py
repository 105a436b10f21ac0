"""Generic column expressions and DataFrame utilities that do not depend on plans."""
