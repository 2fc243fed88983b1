"""Sources: turning fetched pages, logs, registries and recordings into row-per-record tables."""
