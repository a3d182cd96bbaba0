"""Rules for matching inflected forms of English words.

A word's *base forms* are the word itself plus either its entries in a curated exception list or, if it has none, the
results of applying one regular suffix rule. Two words match if they share a base form. A word may have several, so
'lives' matches both 'life' and 'live' although those two do not match each other. Suffix rules are not applied to
words in the exception list, so 'news' does not match 'new'.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping

from citewell.functions.sql import array_of, is_in, literal
from citewell.functions.text import words

# (suffix pattern, replacement) pairs for regular inflections.
_SUFFIX_RULES = (
    ("(?<!s)s", ""),
    ("(?<=[sxzo]|[cs]h)es", ""),
    ("ies|ied", "y"),
    ("ed|ing", ""),
    ("ed|ing", "e"),
    (r"([a-z])\1(?:ed|ing)", "$1"),
)
_SUFFIX_LETTERS = "deginsy"
_MIN_BASE_LENGTH = 3


def _lookup_word(word: str, entries: Mapping[str, str], default: str) -> str:
    """Look up the word's expression in ``entries``. Map lookups are linear, so check set membership first."""
    if not entries:
        return default
    map_lookup = f"map_from_arrays({array_of(entries)}, array({', '.join(entries.values())}))[{word}]"
    return f"if({is_in(word, entries)}, {map_lookup}, {default})"


def _stem_word(word: str) -> str:
    """Strip trailing suffix letters from a word, then collapse a repeated final letter."""
    stripped = word.rstrip(_SUFFIX_LETTERS)
    return stripped.rstrip(stripped[-1:]) + stripped[-1:]


def _stem_tokens(tokens: str) -> str:
    """Apply the SQL equivalent of ``_stem_word`` to each token in an array."""
    stripped = (
        f"transform({tokens}, word -> trim(TRAILING '{_SUFFIX_LETTERS}' FROM word))"
    )
    return f"transform({stripped}, cut -> concat(trim(TRAILING right(cut, 1) FROM cut), right(cut, 1)))"


class Inflection:
    """Matching rules for title search: the stop words to skip and the (form, base) exception list."""

    def __init__(
        self, stop_words: Iterable[str] = (), word_forms: Iterable[tuple[str, str]] = ()
    ):
        self._stop_words = sorted(set(stop_words))
        self._pairs = sorted(
            {
                (form, base)
                for form, listed_base in word_forms
                for base in (form, listed_base)
            }
        )

    def fingerprint(self) -> str:
        """Return a short hash that changes whenever the rules change."""
        return hashlib.sha256(
            repr((_SUFFIX_RULES, self._stop_words, self._pairs)).encode()
        ).hexdigest()[:16]

    def words(self, text: str) -> str:
        """Tokenize text into an array of normalized words, excluding stop words."""
        return words(text, self._stop_words)

    def is_listed(self, word: str) -> str:
        """Check whether a normalized word's base forms come from the exception list rather than the suffix rules."""
        return is_in(word, sorted({form for form, _ in self._pairs}))

    def bases(self, word: str) -> str:
        """Return an array of the distinct base forms of a normalized word."""
        candidates = ", ".join(
            f"regexp_replace({word}, r'(?:{suffix})$', '{replacement}')"
            for suffix, replacement in _SUFFIX_RULES
        )
        regular_bases = f"array_union(array({word}), filter(array({candidates}), base -> length(base) >= {_MIN_BASE_LENGTH}))"
        bases_by_form = defaultdict(list)
        for form, base in self._pairs:
            bases_by_form[form].append(base)
        default_bases = (
            f"if(right({word}, 1) IN ('s', 'd', 'g'), {regular_bases}, array({word}))"
        )
        return _lookup_word(
            word,
            {form: array_of(bases) for form, bases in bases_by_form.items()},
            default_bases,
        )

    def families(self, tokens: str) -> str:
        """Return a join key for each token in an array. Matching words share a key, as do a few false positives.

        Matching is not transitive, so it cannot be expressed directly as an equi-join. Suffix rules never change a
        word's stem, and stems connected through the exception list are mapped to the same key.
        """
        components: dict[str, set[str]] = {}
        for pair in self._pairs:
            component = {
                member
                for stem in map(_stem_word, pair)
                for member in components.get(stem, {stem})
            }
            components |= dict.fromkeys(component, component)
        canonical_stems = {
            stem: literal(min(component))
            for stem, component in sorted(components.items())
            if stem != min(component)
        }
        return f"transform({_stem_tokens(tokens)}, trunk -> {_lookup_word('trunk', canonical_stems, 'trunk')})"

    def beginnings(self, bases: Iterable[str]) -> list[str]:
        """Return prefixes such that every word with one of these base forms starts with at least one of them."""
        bases = set(bases)
        regular_prefixes = {
            base[:-1] if len(base) >= _MIN_BASE_LENGTH and base[-1] in "ey" else base
            for base in bases
        }
        return sorted(
            regular_prefixes | {form for form, base in self._pairs if base in bases}
        )
