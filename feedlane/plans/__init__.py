"""Named jobs: each reads the landed tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs that write (topics, tables,
streams) do so under a fresh folder of the session's shared checkpoint folder
and return what they wrote, read back.
"""
