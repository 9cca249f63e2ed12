"""DataFrame -> DataFrame building blocks that know nothing about medicine.

Column names are arguments, so the same operator serves both source shapes.
"""
