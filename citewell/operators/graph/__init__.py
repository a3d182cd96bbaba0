"""Iterative graph algorithms over a DataFrame of distinct edges (``source``, ``target``) with bigint node IDs.

State is written to the shared checkpoint directory after each pass, so losing an executor costs at most
one pass. Values sent to a high in-degree node are combined by map-side partial aggregation.
"""
