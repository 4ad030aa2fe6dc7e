"""Built-in jobs that run on a directory of tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also accept
`store_dir`, which defaults to a new store in the session's shared directory.
"""
