"""Built-in jobs, organized as one package per dataset.

A job is a function that takes `(spark, data_dir)` and returns a `DataFrame`. Jobs that also write
tables, submission files or models take an `output_dir`. Where a result can be expressed in SQL, a
reference query is stored next to the job in a `.sql` file of the same name, and the tests compare
the job's output against it.
"""
