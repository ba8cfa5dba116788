"""Plan properties: built-in expressions only, no unpartitioned data windows,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from civicstar.plans import audits, catalogue, integration, licences, snapshots, terraces

JOBS = {
    "area": terraces.neighbourhood_area_report,
    "seating": terraces.terrace_seating_by_neighbourhood,
    "dedup": licences.licences_deduplicated,
    "integrated": integration.licences_terraces_integrated,
    "fan_out": integration.licences_per_premises,
    "unmatched": integration.unmatched_terraces,
    "catalogue": catalogue.catalogue_cleaning,
    "profile": audits.column_null_profile,
    "consolidation": snapshots.licence_snapshot_consolidation,
}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_global_window(spark, data_root, name):
    plan = physical_plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not re.search(r"EvalPython|PythonUDF|InPandas|MapInArrow", plan)
    for window in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        # The only unpartitioned window runs over one row per partition.
        assert "__n" in window or "], [" in window and not window.split("], [")[1].startswith("]"), window


def test_scan_prunes_columns_and_pushes_the_file_filter(spark, data_root):
    plan = physical_plan(terraces.neighbourhood_area_report(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,Terrazas_202104.csv)]" in plan
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["Superficie_ES", "desc_barrio_local", "source_file"]
