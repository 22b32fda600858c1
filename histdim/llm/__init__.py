"""Operators that prepare text corpora for training language models.

Each operator is a function over DataFrames of documents.  Nothing else in the library imports this
package.
"""
