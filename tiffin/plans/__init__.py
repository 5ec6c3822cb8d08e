"""Pipeline stages that load the lakehouse layers, and jobs that run them end to end."""
