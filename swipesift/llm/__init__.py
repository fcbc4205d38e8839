"""Text corpus preparation for language-model training: cleaning, search, mixing and tokenization.

Operators read only the columns they name and return only the columns they document, so extra
input columns never cause name collisions. Empty input produces an empty result.
Nothing else in the library imports this package.
"""
