"""Jobs: each reads the source tables of a folder, runs its transforms and
writes its layer tables, and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with working
defaults, so a scheduler can call any of them the same way.
"""
