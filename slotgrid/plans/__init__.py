"""Jobs and reports, with one package per domain.

In each package, ``queries`` contains functions that take ``(spark, data_dir)``, read a directory of
Parquet tables and write only to scratch storage. The other modules take DataFrames and destinations
and are the production entry points. ``sql`` contains equivalent DuckDB SQL, which serves as a
readable reference implementation that the tests compare the queries against.
"""
