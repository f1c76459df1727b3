"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

``signatures`` defines the scheme, ``screen`` prefilters documents that provably have no match,
``candidates`` joins the remaining signatures, ``tiles`` verifies the candidate pairs, and ``join``
is the public API.
"""
