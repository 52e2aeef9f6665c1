"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""
