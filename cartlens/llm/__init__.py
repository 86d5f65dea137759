"""Preparation of training text: filters, de-duplication, decontamination, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame.  ``queries`` applies them to the
tables of a data folder.
"""
