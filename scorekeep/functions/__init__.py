"""Column expressions: stage classification, scoring rules, text and score parsing.

All of them are built from Spark's own functions so they stay inside whole-stage codegen.
"""
