"""End-to-end jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write tables put them under
the session's shared folder (see :mod:`timberflow.storage`) unless an output
folder is given.
"""
