"""Storage I/O for landed files, tables, the model registry and scratch space."""
