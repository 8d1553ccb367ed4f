"""Skew-tolerant distributed operators that Spark lacks. No key's rows have to fit in a single task."""
