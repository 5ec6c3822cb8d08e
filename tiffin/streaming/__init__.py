"""Incremental jobs. Each run processes the data that has arrived since the previous run, then stops."""
