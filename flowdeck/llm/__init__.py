"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and one job that
applies it to the tables of a folder. Nothing else in the library imports
this package.
"""
