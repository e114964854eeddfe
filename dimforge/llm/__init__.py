"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and the job that
runs it over whole source tables.  Nothing outside this folder imports it.
"""
