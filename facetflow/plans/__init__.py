"""Ready-made jobs.  Each takes ``(spark, tables_dir)``, reads the tables it names from
that folder, writes any side outputs under the session's shared work folder and returns a
DataFrame with the job's result."""
