"""Column expressions: clock arithmetic, code parsing and labels, validity rules, text clean-up.

Everything here returns a pyspark Column built from built-in functions, so it runs
inside whole-stage code generation on the executors.
"""
