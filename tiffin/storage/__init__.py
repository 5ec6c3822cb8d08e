"""Storage for tables, streaming checkpoints and intermediate results."""
