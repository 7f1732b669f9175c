"""Column expressions.  Every function takes and returns ``Column`` objects, so
Spark evaluates them inside its generated code over whole tables."""
