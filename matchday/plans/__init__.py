"""Named jobs: each reads a tables folder and returns one DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``; the
parameters have defaults so a job can run with the folder alone.
"""
