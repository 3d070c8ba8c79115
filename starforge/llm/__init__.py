"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; :mod:`starforge.llm.jobs` applies them to whole tables.
"""
