"""Operators that turn a corpus of documents into training data.

Every operator takes a DataFrame and column names and returns a DataFrame.
Row-wise operators return the key column and their results only, so a result
never clashes with other columns of the input; filters return the input's own
columns unchanged.
"""
