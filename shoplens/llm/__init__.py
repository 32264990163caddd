"""Preparing text corpora for language-model training: language, toxicity and quality
scores, token counts, near-duplicate detection, decontamination, source mixing, URL
filters and web archives.

Nothing outside this package imports it.
"""
