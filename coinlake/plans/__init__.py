"""Jobs: composed plans that read the raw tables, run the operators and, where
the job maintains a table, write it. Each ``(spark, data_dir)`` job in
:mod:`coinlake.plans.queries` returns its result as a DataFrame."""
