"""Column expressions shared by the readers and operators (all JVM-side)."""
