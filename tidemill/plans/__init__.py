"""Job definitions, with one package per domain.

In each package, ``queries`` runs the jobs over a directory of tables as functions of
``(spark, tables)``, and ``sql`` provides the equivalent queries in DuckDB SQL.
"""
