"""Column expressions: time windows, rules, rounding and the wire format.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
