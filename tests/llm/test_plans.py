"""Check the physical plans of the corpus operators, including every materialized step."""

import re

import pytest

from citewell.llm import steps
from citewell.llm.decontamination import contaminated_documents
from citewell.llm.mixing import source_mix
from citewell.llm.urls import page_verdicts
from citewell.session import overridden
from citewell.sources.scratch import materialize


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    def capture_plans(query) -> str:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, str(sample_dir.with_name("sf0.001"))).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(steps, "materialize", explain_and_materialize)
    return capture_plans


@pytest.mark.parametrize("query", [contaminated_documents, page_verdicts])
def test_plans_use_only_builtin_functions_and_equi_joins(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans_of(query)
    )


def test_rounding_is_partitioned_by_source_and_node(plans_of):
    assert re.search(
        r"FlatMapGroupsInArrow(.*\n){1,3}.*hashpartitioning\(origin#\d+, node",
        plans_of(source_mix),
    )


def test_checkpoint_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    steps.checkpoint_frame(spark.range(3))
    assert spark.conf.getAll == original_conf
