"""Built-in jobs that read a directory of tables. Each is a function taking ``(spark, data_dir)``.

Jobs that can be expressed in SQL have a DuckDB reference query named ``<JOB>_SQL``. It serves
as the job's specification, and the tests compare the job against it. Jobs that write data
take an optional ``output`` directory, which defaults to scratch space.
"""
