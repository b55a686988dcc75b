"""Column expressions: pixel layout, colour, resize and label encodings.

All are built-in Spark SQL higher-order functions over array columns, so they
run inside the JVM on batch and streaming DataFrames alike.
"""
