"""Text analysis of catalog titles: term extraction, search and similarity."""
