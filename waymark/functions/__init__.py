"""Column-expression helpers. Everything here builds Spark Column
expressions, so it runs inside whole-stage code generation."""
