"""Extract products and reviews from captured HTML.

Each page is sent to a Python worker once for parsing. Deduplication runs after parsing, so raw
HTML is never shuffled.
"""
