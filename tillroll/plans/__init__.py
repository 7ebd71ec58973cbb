"""Jobs and queries over a folder of input tables.

Each public function takes ``(spark, folder)`` — the session and the folder
holding the input Parquet tables — and returns a DataFrame. Jobs additionally
write their tables below a new run folder in the shared checkpoint storage.
Where a query's result can be stated in SQL, the module carries that SQL as a
constant (``*_SQL``) over the same input tables, used by the tests as an
independent oracle.
"""
