"""Column expressions. All are built-in Spark expressions and work with ANSI mode on or off."""
