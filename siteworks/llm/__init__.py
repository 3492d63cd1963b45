"""Training-data operators: classifying, de-duplicating, mixing and packing text corpora.

Each module holds one operator with its own DataFrame interface; ``jobs`` runs them over a
folder of tables.
"""
