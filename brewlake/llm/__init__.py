"""Preparation of text corpora for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
``jobs`` wires them to a folder of tables.  Nothing outside this subpackage
imports it.
"""
