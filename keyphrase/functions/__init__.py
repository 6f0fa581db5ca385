"""Column expressions shared by the operators: line fields, words and scores.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it runs inside
whole-stage code generation on the executors.
"""
