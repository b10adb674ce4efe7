"""Whole runs composed from the operators: collection, search, publishing."""
