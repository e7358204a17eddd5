"""Corpus preparation for language-model training data, as Spark jobs.

Each module holds one operator.  An operator takes DataFrames and returns a
DataFrame, reads only the columns named in its arguments, and leaves every
other column of its input alone.  ``queries`` applies the operators to a folder
of corpus tables with production parameters.
"""
