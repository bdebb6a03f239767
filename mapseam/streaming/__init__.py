"""Structured Streaming jobs that consume the ``road_edits`` inbox.

Each call processes the files that have arrived since the last call with the same
``output_dir``, and returns the stored result. Edits may be duplicated or arrive arbitrarily
late, so the state has no watermark: it keeps one entry per edit or per road.
"""
