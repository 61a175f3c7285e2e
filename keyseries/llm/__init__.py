"""Operators for cleaning, scoring, mixing and tokenising text corpora for language-model training."""
