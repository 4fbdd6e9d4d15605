"""Physical plans: no nested-loop or cartesian joins, filters reach the scans."""

import pytest

from gravewise.plans import kinship, records, search


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
                                
                                kinship.same_plot_relations,
                                records.media_by_entity])
def test_no_nested_loop_join(spark, sf_small, fn):
    text = plan_text(fn(spark, sf_small))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_name_search_reads_only_needed_columns(spark, sf_small):
    text = plan_text(search.name_search(spark, sf_small, "Falcor"))
    assert "birth_place" not in text and "wikidata_id" not in text
