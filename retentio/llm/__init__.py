"""Jobs that prepare text for training language models: cleaning, deduplication, filtering and packing.

Every module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder.
"""
