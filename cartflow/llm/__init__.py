"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator and works on any DataFrame that has an id and a text
column; ``jobs`` applies them to a folder of tables. Rows that share an id are parts of
one document wherever results are per document, and NULL texts are empty texts.
"""
