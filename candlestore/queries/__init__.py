"""Predefined queries over a folder of raw tables, each a function taking `(spark, data_dir)`.

Queries that write files, tables or streams use new scratch folders and return the output read back from them.
Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, used as the reference in tests.
"""
