"""Column-level building blocks: every function here takes and returns ``Column`` expressions (JVM-side)."""
