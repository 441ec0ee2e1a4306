"""Readers for input tables, landing directories and their archives, plain files and web pages."""
