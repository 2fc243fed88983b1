"""Table-level operators: gates, validation, merges, versioning, serving and migrations."""
