"""Test that per-run reference counts are computed in partitions of bounded size."""

from collections import Counter

from citewell.plans.citations import counts
from tests.builders import day, make_df
from tests.checks import assert_same_rows, rows


def test_partitions_scale_with_input_and_citing_works_are_deduplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(counts, "_ENTRIES_PER_TASK", 200)
    records = [
        (day(1 + n % 2), f"w{n % 1500}", ["hub", f"c{n % 1700}", "hub", None])
        for n in range(2000)
    ]
    records += [(day(1), "none", None), (day(1), "empty", [])]
    entries = [
        (run_date, cited, work_id)
        for run_date, work_id, refs in records
        for cited in refs or ()
        if cited
    ]
    mention_counts, citing_counts = (
        Counter(entry[:2] for entry in items) for items in (entries, set(entries))
    )

    batch = make_df(
        spark, records, "execution_date date, id string, referenced_works array<string>"
    )
    actual = rows(
        counts.count_references_per_run(batch).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, mention_counts[key], citing_counts[key]) for key in mention_counts],
    )
    assert max(Counter(row[4] for row in actual).values()) <= 100
