"""Jobs and analyses, grouped by subject.

Each package contains parameterized DataFrame transformations. Its ``queries`` module applies them
with the standard arguments to the tables of a data directory, and its ``sql`` directory holds the
reference SQL that defines the expected results.
"""
