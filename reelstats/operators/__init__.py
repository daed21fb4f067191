"""DataFrame transformations, grouped by subject.

Each function takes and returns DataFrames.  Only full numberings run a job of
their own, to write the rows that they number.
"""
