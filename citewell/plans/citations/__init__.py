"""Citation analytics: exact counts, estimates, impact metrics and the citation graph."""
