"""Training-data operators: scoring, mixing, de-duplication, search and packing.

Each module holds one operator over any table of documents or vectors;
`queries` applies them to a folder of tables.
"""
