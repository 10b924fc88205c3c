"""Named jobs over the stored tables.

Each job is a function `(spark, data_dir, **params) -> DataFrame` that reads
the tables it needs from `data_dir` and returns a lazy DataFrame; writing the
result (snapshot, append, upsert) is a separate step in `hourcast.sources.sinks`.
Where a job's result can be stated in SQL, the module also holds that SQL as a
constant named `<JOB>_SQL`, written for DuckDB over views named like the tables;
the tests compare the two.
"""
