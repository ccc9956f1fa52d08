"""Read inputs and write results on any file system that Spark supports.

Nothing in this package deletes or overwrites a file.
"""
