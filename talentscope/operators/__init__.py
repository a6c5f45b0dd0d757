"""DataFrame operators; column names are parameters wherever the operator is generic."""
