"""Jobs that prepare text corpora for language-model training.

Every job takes DataFrames (documents, pages, messages, ...) and returns DataFrames.
Nothing outside this subpackage imports it.
"""
