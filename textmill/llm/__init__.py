"""Preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables.  Operators take a DataFrame and return a DataFrame; jobs take
``(spark, data_dir)``.  Nothing outside this subpackage imports it.
"""
