"""Column expressions that use only Spark built-in functions.

The most widely used expressions are SQL strings. These reach the JVM in one Py4J call, whereas
each Column API operator takes about a dozen, and that overhead dominates the runtime of small jobs.
"""
