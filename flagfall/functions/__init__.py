"""Expressions composed from Spark's built-in functions, so they run in the JVM.

Most are ``Column`` objects. Functions ending in ``_sql`` return SQL strings instead, so the long
expression lists that nearly every job uses reach Spark in one Py4J call rather than hundreds.
"""
