"""Spark SQL expression builders.

Each builder takes and returns SQL strings, for use with ``selectExpr``, ``where`` or ``F.expr``.
A SQL string reaches the JVM in a single call, whereas a ``Column`` tree needs several calls per node.
"""
