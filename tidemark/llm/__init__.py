"""Corpus preparation for language-model training.

Web archives, sharding, exact and near duplicates, fingerprints, tokenising,
token files, packing and quality scoring, each as a function from DataFrames to
a DataFrame.  Nothing else in the library depends on this subpackage.
"""

from tidemark._ship import by_value

# Code that runs in Python workers travels with the job.
by_value(__name__)
