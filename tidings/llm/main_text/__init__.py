"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees.

``dom`` and ``features`` represent pages as trees, ``tree_field`` implements the model, ``layouts``
generates labelled pages for unlabelled crawls, and ``extraction`` contains the Spark jobs for training
and extraction.
"""
