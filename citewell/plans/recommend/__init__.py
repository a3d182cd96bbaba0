"""Recommend works by impact, citation count, keyword and random sampling."""
