"""Table readers with declared schemas and the synthetic shape generators."""
