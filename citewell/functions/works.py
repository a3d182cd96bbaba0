"""Expressions over the columns of a work record."""

from citewell.functions.text import lower_ascii

DOMAIN_ID = "primary_topic.domain.id"
DOMAIN = "primary_topic.domain.display_name"
FIELD = "primary_topic.field.display_name"
SUBFIELD = "primary_topic.subfield.display_name"
TOPIC_NAMES = (f"{DOMAIN} AS domain", f"{FIELD} AS field", f"{SUBFIELD} AS subfield")

# The four domains shown in reports, in display order.
MAIN_DOMAINS = (
    "Physical Sciences",
    "Life Sciences",
    "Health Sciences",
    "Social Sciences",
)

# Spark sorts NaN above every number, but a NaN impact score means "missing", so convert it to null.
IMPACT = "nanvl(fwci, NULL)"
IMPACT_DESC = f"{IMPACT} DESC NULLS LAST"

HAS_ENGLISH_TITLE = "lang = 'en' AND display_name IS NOT NULL"
DISTINCT_REFERENCES = "array_distinct(array_compact(referenced_works))"


def or_unknown(name: str) -> str:
    return f"coalesce({name}, 'unknown')"


def short_id(url: str) -> str:
    """Return the text after the last slash, or the whole string if there is no slash."""
    return f"substring_index({url}, '/', -1)"


def to_column_name(name: str) -> str:
    """Convert a category name to a column name by replacing spaces and hyphens with '_'."""
    return f"replace(replace({name}, ' ', '_'), '-', '_')"


def citation_sum(counts: str = "counts_by_year", years: str = "IS NOT NULL") -> str:
    """Sum the citations of entries whose year satisfies the ``years`` predicate; 0 if there are none."""
    count = f"if(entry.year {years}, coalesce(entry.cited_by_count, 0), 0)"
    return f"if({counts} IS NULL, 0L, aggregate({counts}, 0L, (sum, entry) -> try_add(sum, {count})))"


def keyword_text(names: str = "keywords.display_name") -> str:
    """Join the non-empty names with commas, preserving order; '' if there are none."""
    return f"concat_ws(', ', array_remove({names}, ''))"


def doi_key(doi: str = "doi") -> str:
    """Normalize a DOI by stripping the resolver prefix and padding and lowercasing ASCII; null if it is not a DOI."""
    stripped_doi = f"rtrim(substring({doi}, nullif(instr({doi}, '10.'), 0)))"
    return lower_ascii(stripped_doi)


# Flattened work columns for display and storage, excluding the id.
DETAIL_COLUMNS = (
    "display_name AS title",
    "doi",
    "publication_date",
    "type",
    "is_oa",
    *TOPIC_NAMES,
    f"{citation_sum()} AS citations_past_decade",
    f"{keyword_text()} AS keywords",
    "fwci",
)
