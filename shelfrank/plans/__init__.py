"""Predefined jobs. Each takes ``(spark, sources)`` plus keyword arguments and returns a DataFrame.

``sources`` specifies the input table locations; see :data:`shelfrank.sources.inputs.Sources`. Jobs that
write output take a ``target`` and return the data read back from it. Without a target, they write to
the shared scratch directory, which amounts to a dry run.

Each module has a companion ``<module>_sql.py`` with equivalent reference queries in DuckDB SQL; the
tests compare the results of the two.
"""
