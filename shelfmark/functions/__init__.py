"""Column-level building blocks: each function maps Columns to a Column and runs inside the JVM."""
