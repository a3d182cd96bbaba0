"""Expressions for normalizing, tokenizing and matching titles."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from citewell.functions.sql import is_in

# Keyword terms are bigrams or trigrams.
TERM_LENGTHS = (2, 3)


@dataclass(frozen=True)
class StopWords:
    """``general`` words are removed before building n-grams; ``academic`` words disqualify a term as a keyword."""

    general: tuple[str, ...] = ()
    academic: tuple[str, ...] = ()


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only. Unlike ``lower``, this is locale-independent and loads no case-mapping tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _fold_case(text: str) -> str:
    """Lowercase the characters that map to a-z: A-Z, the Kelvin sign and the dotted capital I."""
    return lower_ascii(f"replace(replace({text}, '\u212a', 'k'), '\u0130', 'i\u0307')")


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words of a-z and 0-9, separated by single spaces."""
    return f"trim(regexp_replace({_fold_case(text)}, '[^a-z0-9]+', ' '))"


def words(text: str, without: Iterable[str] = (), min_length: int = 1) -> str:
    """Tokenize text into an array of normalized words."""
    tokens = f"regexp_extract_all({_fold_case(text)}, '[a-z0-9]{{{min_length},}}', 0)"
    stop_words = sorted(without)
    return (
        f"filter({tokens}, word -> NOT {is_in('word', stop_words)})"
        if stop_words
        else tokens
    )


def _ngram_at(tokens: str, length: int) -> str:
    """Build the n-gram of ``length`` tokens at index ``start``. Short n-grams are much faster without ``slice``."""
    if length > 6:
        return f"array_join(slice({tokens}, start + 1, {length}), ' ')"
    return "concat({})".format(
        ", ' ', ".join(f"{tokens}[start + {offset}]" for offset in range(length))
    )


def ngrams(tokens: str, lengths: Iterable[int] = TERM_LENGTHS) -> str:
    """Return all n-grams of the given lengths from the ``tokens`` column."""
    ngram_arrays = (
        f"transform(slice({tokens}, {length}, array_size({tokens})), (_, start) -> {_ngram_at(tokens, length)})"
        for length in lengths
    )
    return f"concat({', '.join(ngram_arrays)})"


def may_contain_phrase(text: str, phrases: Iterable[str]) -> str:
    """Build a cheap prefilter for text containing any of a few normalized phrases. It has no false negatives."""
    pattern = "|".join(
        sorted({phrase.replace(" ", "[^a-z0-9]+") for phrase in phrases})
    )
    return f"{_fold_case(text)} RLIKE '{pattern}'" if pattern else "false"


def may_contain_words(text: str, phrases: Iterable[Iterable[Iterable[str]]]) -> str:
    """Build a cheap prefilter for text containing, in order, one of the given prefixes for each word of a phrase."""
    phrase_patterns = (
        "(?s)^" + "".join(f"(?>.*?(?:{'|'.join(prefixes)}))" for prefixes in phrase)
        for phrase in phrases
    )
    pattern = "|".join(sorted(set(phrase_patterns)))
    return f"{_fold_case(text)} RLIKE '{pattern}'" if pattern else "false"


def contains_any_word(term: str, word_list: Iterable[str]) -> str:
    """Check whether any word of the term is in ``word_list``."""
    return f"exists(split({term}, ' '), word -> {is_in('word', sorted(word_list))})"
