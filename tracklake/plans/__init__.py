"""Jobs over a folder of landed tables: each takes ``(spark, root)``.

A job reads the landed tables under ``root``, runs the operators, writes
the layers its task calls for under the session's lake root and returns
its result as a DataFrame.
"""
