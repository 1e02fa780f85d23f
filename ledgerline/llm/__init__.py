"""Operators that prepare text corpora for training language models.

Modules of this package run Python on the executors: ship the package with ``--py-files`` or
install it on every machine.
"""
