"""Column expressions: positional parsing, text formats, keys and times.

Everything here is a built-in Spark expression, so it runs inside whole-stage
generated code next to the scan and the operators that use it.
"""
