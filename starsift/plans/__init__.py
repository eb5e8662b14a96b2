"""The data pipeline, with one package per stage from captured pages to published scores.

In each package, topic modules hold DataFrame transformations and the jobs that read and write a
`Warehouse`. `queries` exposes them as ad hoc queries over a folder of input tables, and `sql` provides
plain SQL reference implementations for the tests.
"""
