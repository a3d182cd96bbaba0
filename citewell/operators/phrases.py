"""Match documents against any number of phrases using an equi-join on n-grams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from citewell.functions.inflection import Inflection
from citewell.functions.text import ngrams
from citewell.sources.control import collect_distinct_values
from citewell.sources.scratch import materialize


def _lengths(phrases: DataFrame) -> list[int]:
    return collect_distinct_values(phrases, "array_size(split(phrase, ' '))") or [1]


def match_phrases(
    documents: DataFrame, phrases: DataFrame, lengths: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per document and ``phrase`` that occurs contiguously in its ``words`` array.

    Each document is exploded into n-grams of every phrase length, which are then semi-joined to
    the phrases. The cost per document does not depend on the number of phrases.
    """
    doc_ngrams = documents.selectExpr(
        "* EXCEPT (words)",
        f"explode(array_distinct({ngrams('words', lengths or _lengths(phrases))})) AS phrase",
    )
    return doc_ngrams.join(phrases, "phrase", "left_semi")


def _add_word_families(phrases: DataFrame, inflection: Inflection) -> DataFrame:
    tokens = "split(phrase, ' ')"
    return phrases.selectExpr(
        "phrase",
        f"transform({tokens}, token -> {inflection.bases('token')}) AS bases",
        f"array_join({inflection.families(tokens)}, ' ') AS families",
    )


def _extract_family_ngrams(
    documents: DataFrame, inflection: Inflection, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per document and n-gram of word ``families``, with its comma-separated ``spellings``."""
    doc_ngrams = documents.selectExpr(
        "*", f"{inflection.families('words')} AS keys"
    ).selectExpr(
        "* EXCEPT (words, keys)",
        f"{ngrams('words', lengths)} AS runs",
        f"{ngrams('keys', lengths)} AS kins",
        "array_size(array_distinct(words)) > array_size(array_distinct(keys)) AS is_mixed",
    )
    # Sort only when a document has two distinct words from one family; otherwise each n-gram has a single spelling.
    doc_ngrams = doc_ngrams.selectExpr(
        "*", "if(is_mixed, sort_array(arrays_zip(kins, runs)), NULL) AS pairs"
    )
    delimited_ngrams = """transform(pairs, (pair, n) -> CASE WHEN pair = get(pairs, n - 1) THEN ''
        WHEN pair.kins = get(pairs, n - 1).kins THEN concat(',', pair.runs) ELSE concat(';', pair.runs) END)"""
    spellings = f"if(is_mixed, split(substr(array_join({delimited_ngrams}, ''), 2), ';'), array_distinct(runs))"
    return doc_ngrams.selectExpr(
        "* EXCEPT (runs, kins, is_mixed, pairs)",
        f"inline_outer(arrays_zip({spellings}, array_distinct(coalesce(pairs.kins, kins)))) AS (spellings, families)",
    )


def _match_spellings(
    doc_ngrams: DataFrame, phrase_families: DataFrame, inflection: Inflection
) -> DataFrame:
    """Join n-grams to phrases on ``families``, keeping each ``phrase`` that matches at least one spelling."""
    token_matches = f"zip_with(split(run, ' '), bases, (token, theirs) -> arrays_overlap({inflection.bases('token')}, theirs))"
    is_match = f"exists(split(spellings, ','), run -> run = phrase OR array_min({token_matches}))"
    # The planner underestimates the size of exploded rows and might broadcast them if this were an inner join.
    joined = doc_ngrams.join(phrase_families, "families", "left")
    matched_phrase = f"if(phrase IS NOT NULL AND {is_match}, array(phrase), NULL)"
    return joined.selectExpr(
        "* EXCEPT (families, phrase, bases)", f"explode({matched_phrase}) AS phrase"
    )


def match_inflected(
    documents: DataFrame,
    phrases: DataFrame,
    inflection: Inflection,
    lengths: Sequence[int] | None = None,
    condense: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Match phrases like ``match_phrases``, but allow inflected forms of each word.

    N-grams are joined to phrases on word families before their base forms are computed and compared. Neither side
    is expanded into all its forms, and a common word does not cause a cross product of its documents and phrases.

    ``condense`` pre-aggregates the documents: it receives them with a list of key columns and returns one row per
    key. Documents with the same key match the same phrases, so the aggregated row is joined instead. A document
    contributes to at most one row per phrase.
    """
    doc_ngrams = _extract_family_ngrams(
        documents, inflection, lengths or _lengths(phrases)
    )
    phrase_families = _add_word_families(phrases, inflection)
    if condense is None:
        return (
            _match_spellings(doc_ngrams, phrase_families, inflection)
            .drop("spellings")
            .distinct()
        )
    phrase_families = materialize(phrase_families)
    # The set of 32-bit hashes is small enough to broadcast and filters out most n-grams before any shuffle.
    family_hashes = materialize(
        phrase_families.selectExpr("hash(families) AS code").distinct()
    )
    candidates = (
        doc_ngrams.selectExpr("*", "hash(families) AS code")
        .join(family_hashes, "code", "left_semi")
        .drop("code")
    )
    return _match_spellings(
        condense(candidates, ["spellings", "families"]), phrase_families, inflection
    ).drop("spellings")
