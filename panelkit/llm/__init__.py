"""Building blocks of a training-data pipeline: tokenising, deduplication, filters and scores for texts.

Each module holds one operator with its own interface; ``queries`` applies them to
the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
