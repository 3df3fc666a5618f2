"""Column expressions. All use Spark's built-in functions and are safe under ANSI mode."""
