"""DataFrame-to-DataFrame operators used to build the jobs.

The operators share four table schemas. Any additional columns are passed through.

* layer: a key and a nested geometry, by default ``identificador`` and ``geometria``
* paths: ``part, ring, path``
* segments: ``x1, y1, x2, y2``
* points: ``x, y``
"""
