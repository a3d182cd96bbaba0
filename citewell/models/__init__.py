"""Models trained on the catalog.

Features are hashed into a fixed number of buckets, so a model's size does not depend on the data and
scoring is a map over rows. Works whose id ends in 0 or 5 are held out from training and used for
evaluation.
"""
