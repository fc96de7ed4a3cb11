"""Operators for preparing large text corpora: filtering, deduplication, mixing, packing, scoring.

Each module holds one operator that takes DataFrames and parameters.
:mod:`touchline.llm.queries` applies them to a folder of tables.
"""
