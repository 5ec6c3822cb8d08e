"""Data sources: the order topic, file and table streams, and directories of input tables."""
