"""Expressions that format numbers and titles for reports."""


def format_thousands(number: str) -> str:
    """Format a number with thousands separators, such as '1,234,567'."""
    return f"format_number({number}, 0)"


def format_percent(numerator: str, denominator: str) -> str:
    """Format a ratio as a percentage with one decimal, such as '12.2%'; null if the denominator is 0.

    Uses integer arithmetic for exact half-even rounding, which doubles cannot guarantee.
    """
    divisor = f"nullif({denominator}, 0)"
    tenths = f"({numerator} * 1000 DIV {divisor})"
    excess_over_half = f"({numerator} * 1000 % {divisor} * 2 - {divisor})"
    rounded = f"({tenths} + int({excess_over_half} > 0 OR {excess_over_half} = 0 AND {tenths} % 2 = 1))"
    return f"concat({rounded} DIV 10, '.', {rounded} % 10, '%')"


def truncate_title(title: str, width: int = 50) -> str:
    """Truncate a title to ``width`` characters and append '...', unless it is shorter than ``width``."""
    return (
        f"if(length({title}) < {width}, {title}, concat(left({title}, {width}), '...'))"
    )
