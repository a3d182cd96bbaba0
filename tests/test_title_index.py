"""Tests for inflection-aware title search: inflection rules, title scans, and the inverted index."""

import random
import re
from itertools import product

import pytest

from citewell.functions.inflection import Inflection
from citewell.functions.text import may_contain_words
from citewell.plans.titles import index as index_module
from citewell.plans.titles.audit import audit_search_words
from citewell.plans.titles.index import (
    INDEXED_TITLES,
    TITLE_POSTINGS,
    StaleIndexError,
    TitleIndex,
    get_catalog_titles,
    refresh_title_index,
)
from citewell.plans.titles.search import get_keyword_bases, scan_titles, search_titles
from citewell.sources.tables import Table
from tests.builders import make_df
from tests.checks import (
    PAGE_ROWS,
    SimulatedKill,
    assert_same_rows,
    rows,
    count_scanned_rows,
    run_spec_sql,
    values,
)

TITLES_SCHEMA = "id string, title string"
IRREGULAR_FORMS = [
    ("lives", "life"),
    ("lives", "live"),
    ("news", "news"),
    ("mice", "mouse"),
    ("went", "go"),
]
INFLECTION_RULES = Inflection(["of", "the"], IRREGULAR_FORMS)

MATCHING_PAIRS = """exceed/exceeded proceed/proceeded gpu/gpus menu/menus crisis/crises thesis/theses die/dying live/lives
    life/lives leave/leaves leaf/leaves study/studies studied/studying map/mapping maps/mapped mapping/mappings
    signalled/signaling analysis/analyses virus/viruses processes/processing scale/scaled scales/scaling ages/aging
    age/ageing agrees/agreed needs/needed box/boxes adds/added rates/rated ring/rings gas/gases biases/biased lens/lenses
    case/cases idea/ideas embed/embedding embeds/embedded matrix/matrices indices/indexed child/children mouse/mice"""
NON_MATCHING_PAIRS = "news/new life/live leaf/leave rat/rated red/ring class/clas care/car planed/plan ass/as 100ed/10"


def reference_base_forms(word: str) -> set[str]:
    if irregular_bases := {base for form, base in IRREGULAR_FORMS if form == word}:
        return {word} | irregular_bases
    candidates = (
        {word[:-1]} if word.endswith("s") and not word.endswith("ss") else set()
    )
    candidates |= (
        {word[:-2]}
        if word.endswith(("ses", "xes", "zes", "oes", "ches", "shes"))
        else set()
    )
    candidates |= {word[:-3] + "y"} if word.endswith(("ies", "ied")) else set()
    for stem in (
        word.removesuffix(suffix) for suffix in ("ed", "ing") if word.endswith(suffix)
    ):
        candidates |= {
            stem,
            stem + "e",
            stem[:-1] if stem[-1:] == stem[-2:-1] else stem,
        }
    return {word} | {base for base in candidates if len(base) >= 3}


def reference_tokenize(text: str | None) -> list[set[str]]:
    return [
        reference_base_forms(word)
        for word in re.findall("[a-z0-9]+", (text or "").lower())
        if word not in ("of", "the")
    ]


def reference_search(titles: dict, keywords: list[str]) -> list[tuple]:
    tokenized_titles, tokenized_keywords = (
        {key: reference_tokenize(text) for key, text in texts}
        for texts in (titles.items(), zip(keywords, keywords))
    )
    return [
        (keyword, work_id)
        for (keyword, query_tokens), (work_id, title_tokens) in product(
            tokenized_keywords.items(), tokenized_titles.items()
        )
        if query_tokens
        and any(
            all(map(set.intersection, query_tokens, title_tokens[start:]))
            for start in range(len(title_tokens) - len(query_tokens) + 1)
        )
    ]


def reference_postings(titles: dict) -> list[tuple]:
    tokenized_titles = {
        work_id: reference_tokenize(title) for work_id, title in titles.items()
    }
    return [
        (
            base,
            work_id,
            [
                position
                for position, bases in enumerate(tokens, start=1)
                if base in bases
            ],
        )
        for work_id, tokens in tokenized_titles.items()
        for base in set().union(*tokens)
    ]


def make_random_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    stems = ["map", "mapp", "tr", "us", "box", "see", "ski"]
    suffixes = ["", "s", "e", "es", "ed", "ing", "y", "ies", "ied"]
    words = [
        *map("".join, product(stems, suffixes)),
        *"lives life live living news new mice mouse went go of the".split(),
    ]
    return [
        " ".join(rng.choices(words, k=rng.randint(1, max_words))) for _ in range(count)
    ]


@pytest.fixture
def titles() -> dict:
    return {
        f"w{n}": title
        for n, title in enumerate(
            [*make_random_texts(1, 150, 8), None, "", "Of the", "MAPS: the-Box"]
        )
    }


@pytest.fixture
def index(spark, warehouse, titles) -> TitleIndex:
    title_index = TitleIndex(warehouse, INFLECTION_RULES)
    title_index.build(make_df(spark, titles.items(), TITLES_SCHEMA))
    return title_index


def test_matches_only_inflections_of_the_same_word(spark, sample):
    pairs = [
        pair.split("/") for pair in f"{MATCHING_PAIRS} {NON_MATCHING_PAIRS}".split()
    ]
    works_df = make_df(
        spark, {(word,) for pair in pairs for word in pair}, "title string"
    )
    matches = set(
        rows(
            scan_titles(works_df, values(works_df, "title"), sample.inflection),
            "phrase",
            "title",
        )
    )
    assert [
        f"{left}/{right}" for left, right in pairs if (left, right) in matches
    ] == MATCHING_PAIRS.split()
    assert matches == {(right, left) for left, right in matches}


def test_index_scan_and_bulk_search_match_reference(spark, index, titles):
    keywords = sorted(
        {
            text
            for text in make_random_texts(2, 250, 3)
            if not {"of", "the"} & set(text.split())
        }
    )
    expected = reference_search(titles, keywords)
    works_df = make_df(spark, titles.items(), TITLES_SCHEMA)
    assert sum(" " in keyword for keyword, _ in expected) > 100

    assert_same_rows(rows(index.search(keywords)), expected)
    assert_same_rows(
        rows(scan_titles(works_df, keywords, INFLECTION_RULES), "phrase", "id"),
        expected,
    )
    catalog_df = works_df.selectExpr("id", "title AS display_name", "0D AS fwci")
    matches_df = search_titles(
        catalog_df,
        make_df(spark, zip(keywords), "phrase string"),
        INFLECTION_RULES,
        limit=1000,
    )
    assert_same_rows(rows(matches_df, "phrase", "id"), expected)


def test_keyword_prefilter_has_no_false_negatives(spark, titles):
    keywords = make_random_texts(3, 60, 2)
    keyword_bases = get_keyword_bases(spark, keywords, INFLECTION_RULES)
    predicates = [
        may_contain_words(
            "title", [map(INFLECTION_RULES.beginnings, keyword_bases[keyword])]
        )
        for keyword in keywords
    ]
    passed = dict(
        rows(
            make_df(spark, titles.items(), TITLES_SCHEMA),
            "id",
            f"array({', '.join(predicates)}) AS passed",
        )
    )
    assert all(
        passed[work_id][keywords.index(keyword)]
        for keyword, work_id in reference_search(titles, keywords)
    )


def test_scan_tokenizes_only_candidate_titles(spark):
    class GuardedInflection(Inflection):
        def words(self, text: str) -> str:
            return super().words(
                f"if({text} LIKE 'Dark%', raise_error('analysed in vain'), {text})"
            )

    works_df = make_df(
        spark,
        zip(["Dark matter", "Dark reefs and corals", "Corals of the reef"]),
        "title string",
    ).repartition(2)
    assert values(
        scan_titles(works_df, ["coral reefs"], GuardedInflection(["of", "the"])),
        "title",
    ) == ["Corals of the reef"]


def test_search_prunes_buckets_by_base_form(warehouse, index, titles, capsys):
    matches_df = index.search(["The mice", "of", ""])
    matches_df.explain("formatted")
    assert "In(base, [mice,mouse])" in capsys.readouterr().out

    postings_df = warehouse.read(TITLE_POSTINGS)
    required_files = set(
        values(
            postings_df.where("base IN ('mice', 'mouse')"),
            "substring_index(input_file_name(), '/', -2)",
        )
    )
    pruned_files = [
        file
        for file in postings_df.inputFiles()
        if not file.endswith(tuple(required_files))
    ]
    assert len(pruned_files) > 20
    for file in pruned_files:
        with open(file.removeprefix("file:"), "w") as corrupt_file:
            corrupt_file.write("spoiled on purpose, so that reading it would fail")
    assert_same_rows(rows(matches_df), reference_search(titles, ["The mice"]))


@pytest.mark.parametrize(("bound", "voting"), [(2, 3), (1, 302)])
def test_search_filters_postings_by_rarest_word_within_broadcast_limit(
    spark, warehouse, monkeypatch, bound, voting
):
    titles = {f"w{n}": "Deep maps" for n in range(299)} | {
        "found": "Mapping the mice",
        "other": "A mouse",
    }
    index = TitleIndex(warehouse, INFLECTION_RULES)
    original_filter = index_module._with_rarest_word
    filtered_dfs = []
    index.build(make_df(spark, titles.items(), TITLES_SCHEMA))
    monkeypatch.setattr(index_module, "BROADCAST_CANDIDATES", bound)
    monkeypatch.setattr(
        index_module,
        "_with_rarest_word",
        lambda postings: filtered_dfs.append(original_filter(postings))
        or filtered_dfs[0],
    )

    assert rows(index.search(["map mouse"])) == [("map mouse", "found")]
    assert filtered_dfs[0].count() == voting


def test_audit_suggests_most_likely_base_for_unmatched_words(spark, warehouse):
    titles = [
        "Vortex maps",
        "Mapping a vortex",
        "Vorticity",
        "Formula",
        "Formula one",
        "Formulary",
        "Mice",
    ]
    index = TitleIndex(warehouse, INFLECTION_RULES)
    index.build(make_df(spark, zip(titles, titles, strict=True), TITLES_SCHEMA))
    keywords = [
        "mapped MAPPED",
        "the mapped mice",
        "vortae",
        "vortices",
        "formulae",
        "formulae",
        "vox",
        "of",
        "",
        None,
    ]
    audit_df = audit_search_words(
        make_df(spark, zip(keywords), "keyword string"),
        index.postings(),
        INFLECTION_RULES,
    )
    assert rows(audit_df) == [
        ("formulae", 2, 0, False, "formula"),
        ("mapped", 2, 2, False, None),
        ("mice", 1, 1, True, None),
        ("vortae", 1, 0, False, "vortex"),
        ("vortices", 1, 0, False, "vorticity"),
        ("vox", 1, 0, False, None),
    ]


def test_incremental_updates_match_full_rebuild_without_rewriting_files(
    spark, warehouse, index, titles
):
    initial_files = set(warehouse.read(TITLE_POSTINGS).inputFiles())
    keywords = make_random_texts(4, 40, 2)
    batches = [
        (
            {
                "w0": None,
                "w1": "Mice lives",
                "w2": titles["w2"],
                "new": "boxes of maps",
                "absent": None,
            },
            3,
        ),
        ({"w0": "went skiing", "w1": "lives mice lives", "new": None}, 3),
        ({"w0": "went skiing", "new": None}, 0),
    ]
    for changes, expected_count in batches:
        assert (
            index.update(make_df(spark, changes.items(), TITLES_SCHEMA))
            == expected_count
        )
        titles |= changes
        assert_same_rows(rows(index.postings()), reference_postings(titles))
    assert_same_rows(rows(index.search(keywords)), reference_search(titles, keywords))

    assert index.generations() == [1, 2, 3] and initial_files < set(
        warehouse.read(TITLE_POSTINGS).inputFiles()
    )
    assert set(values(warehouse.read(TITLE_POSTINGS, [2, 3]), "id")) == {
        "w0",
        "w1",
        "new",
    }


def test_interrupted_write_leaves_index_unchanged(spark, index, titles, monkeypatch):
    original_publish = Table.publish

    def crash_before_publishing_titles(table, *args):
        if table.spec == INDEXED_TITLES:
            raise SimulatedKill
        original_publish(table, *args)

    for operation in (
        index.fold,
        lambda: index.update(make_df(spark, [("w0", "lost update")], TITLES_SCHEMA)),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
            patch.setattr(Table, "publish", crash_before_publishing_titles)
            operation()
        assert_same_rows(rows(index.postings()), reference_postings(titles))

    index.update(make_df(spark, [("w1", None)], TITLES_SCHEMA))
    assert_same_rows(rows(index.postings()), reference_postings(titles | {"w1": None}))


def test_compacts_small_generations_without_rewriting_the_first(
    spark, warehouse, index, titles, monkeypatch
):
    monkeypatch.setattr(index_module, "MAX_GENERATIONS", 2)
    initial_files = set(warehouse.read(TITLE_POSTINGS).inputFiles())
    for changes in (
        {"w0": None, "w1": "mice"},
        {"w1": "went boxing", "new": "maps"},
        {"new": None, "w2": "news"},
    ):
        index.update(make_df(spark, changes.items(), TITLES_SCHEMA))
        titles |= changes

    assert index.generations() == [1, 5] and warehouse.table(
        TITLE_POSTINGS
    ).partitions() == {"1", "5"}
    assert initial_files < set(warehouse.read(TITLE_POSTINGS).inputFiles())
    assert_same_rows(rows(index.postings()), reference_postings(titles))
    assert dict(rows(index.titles())) == {
        work_id: title for work_id, title in titles.items() if title is not None
    }


def test_compacts_all_generations_when_changes_exceed_first_generation_size(
    spark, warehouse, index, titles, monkeypatch
):
    monkeypatch.setattr(index_module, "MAX_GENERATIONS", 2)
    for seed, work_id in enumerate(("w0", "w1")):
        del titles[work_id]
        titles |= {
            f"after {work_id} {n}": title
            for n, title in enumerate(make_random_texts(seed, 80, 3))
        }
        index.synchronize(make_df(spark, titles.items(), TITLES_SCHEMA))
    assert index.generations() == [4]
    assert_same_rows(
        rows(warehouse.read(TITLE_POSTINGS).drop("generation")),
        reference_postings(titles),
    )


def test_write_amplification_is_bounded_over_a_month_of_per_minute_updates():
    sizes = {1: 10**6}
    num_updates = 30 * 24 * 60
    rewritten_rows = 0
    peak_generations = 0
    for _ in range(num_updates):
        sizes[max(sizes) + 1] = 1
        peak_generations = max(peak_generations, len(sizes))
        if to_merge := index_module._worth_merging(sizes):
            sizes[to_merge[-1] + 1] = sum(map(sizes.pop, to_merge))
            rewritten_rows += sizes[to_merge[-1] + 1]
    assert 1 in sizes and rewritten_rows <= 10 * num_updates
    assert peak_generations <= index_module.MAX_GENERATIONS + num_updates.bit_length()


def test_small_update_reads_only_pages_containing_changed_ids(spark, warehouse):
    index = TitleIndex(warehouse, INFLECTION_RULES)
    index.build(
        spark.range(10 * PAGE_ROWS).selectExpr(
            "string(xxhash64(id)) AS id", "'' AS title"
        )
    )
    changed_ids_df = index.titles().select("id").limit(2)
    assert 2 <= count_scanned_rows(index._titles_of(changed_ids_df)) <= 2 * PAGE_ROWS


def test_update_exceeding_id_lookup_limit_matches_reference(
    spark, index, titles, monkeypatch
):
    monkeypatch.setattr(index_module, "LOOKED_UP_IDS", 2)
    changes = {
        "w0": None,
        "w1": "Mice lives",
        "w2": titles["w2"],
        "w3": "maps",
        "new": "boxes",
    }
    assert index.update(make_df(spark, changes.items(), TITLES_SCHEMA)) == 4
    assert_same_rows(rows(index.postings()), reference_postings(titles | changes))


def test_changed_inflection_rules_raise_stale_index_error_until_rebuild(
    spark, warehouse, index
):
    new_rules_index = TitleIndex(warehouse, Inflection())
    works_df = make_df(spark, [("w0", "news")], TITLES_SCHEMA)
    for operation in (
        lambda: new_rules_index.search(["new"]),
        lambda: new_rules_index.update(works_df),
    ):
        with pytest.raises(StaleIndexError):
            operation()
    new_rules_index.synchronize(works_df)
    assert rows(new_rules_index.search(["new"])) == [("new", "w0")]


def test_refresh_with_lookup_responses_is_idempotent(sample, warehouse):
    TitleIndex(warehouse, sample.inflection).build(get_catalog_titles(sample.works))
    for _ in range(2):
        index = refresh_title_index(sample, warehouse, look_up=True)
        assert index.generations() == [1, 2]
    assert_same_rows(
        rows(index.postings()), run_spec_sql(sample.folder, "title_index_job")
    )
