"""Operations that turn a crawl into training data for language models.

Each module is one operator with its own interface on DataFrames; ``jobs``
applies them to the tables of a folder.
"""
