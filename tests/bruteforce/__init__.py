"""Brute-force, single-machine reference implementations of the jobs.

They use exact rational arithmetic and share no code with the jobs under test.
"""
