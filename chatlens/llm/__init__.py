"""Operators for preparing text corpora for language models; each module is one operator."""
