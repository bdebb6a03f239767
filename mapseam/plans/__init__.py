"""Batch jobs and reports. Each takes a session and the folder of the delivered tables.

Jobs publish their tables in ``output_dir`` and return what they wrote as read back.
Reports given an ``output_dir`` look at the layers as earlier jobs have left them there.
"""
