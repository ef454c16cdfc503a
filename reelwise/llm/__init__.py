"""Operators that prepare a text corpus for language model training.

Each operator takes DataFrames and reads only its documented columns, so extra columns have no effect regardless of
their names. ``queries`` applies each operator to the tables in a data folder. The rest of the library does not depend
on this package.
"""
