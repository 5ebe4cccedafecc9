"""Text corpus preprocessing for language model training: filtering, scanning, deduplication, tokenisation and archives.

The operators accept any table with a text column; those that report on or compare documents also need an ID column.
Null text is always treated as empty. ``jobs`` applies the operators to the standard tables. Nothing else in fitloom
depends on this package.
"""
