"""Ready-made jobs. Each takes a session and a folder of input tables, and returns its result.

Jobs that read topics or store something also take a ``Setup``, which names the broker and the lake.
Beside each module, a ``*_sql`` module states its results independently, in DuckDB SQL, and the tests
hold the two against each other.
"""
