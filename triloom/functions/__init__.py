"""Column expressions that use only built-in Spark functions and tolerate malformed input, even in ANSI mode."""
