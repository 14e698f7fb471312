"""The jobs, one package per subject.

A package's modules hold the jobs themselves, which take DataFrames, a ``Staging`` or a
``Warehouse``. Its ``queries`` module runs each of them end to end on a folder of exported tables,
and its ``sql`` folder states the same results in plain SQL, for the tests to compare with.
"""
