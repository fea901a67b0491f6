"""Table-writing jobs replace whole scopes and can be rerun."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterscope.plans import jobs
from rosterscope.plans.versions import read_scopes, read_table_version, replace_scopes


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_rewriting_one_league_leaves_all_others_unchanged(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="scored-"), "scored")
    full = jobs.write_scored(spark, root, out)
    season = (full.groupBy("season").agg(F.countDistinct("league_id").alias("n"),
                                         F.min("league_id").alias("league")).where("n > 1").first())
    before = rows(full)
    again = jobs.write_scored(spark, root, out, scopes=[(season["league"], season["season"])])
    assert rows(again) == before
    other = jobs.write_scored(spark, root, out, mode="percentile",
                              scopes=[(season["league"], season["season"])])
    one = (F.col("league_id") == season["league"]) & (F.col("season") == season["season"])
    assert rows(other.where(~one)) == rows(full.where(~one))
    assert rows(other.where(one)) != rows(full.where(one))


def test_a_scope_without_new_rows_disappears(spark, tmp_path):
    schema = "league_id long, season int, x int"
    table = str(tmp_path / "t")
    replace_scopes(spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (1, 2021, 3)], schema), table)
    scopes = spark.createDataFrame([(2, 2020), (1, 2021)], "league_id long, season int")
    replace_scopes(spark.createDataFrame([(1, 2021, 4)], schema), table, scopes)
    assert sorted(r["x"] for r in read_scopes(spark, table).collect()) == [1, 4]


@pytest.mark.parametrize("job,tables", [
    ("current_sheets", ["quotes", "stats"]), ("trade_verdicts", ["verdicts", "quarantine"]),
    ("league_verdicts", [""]), ("offer_status", [""])])
def test_reruns_give_the_same_table(spark, data_dir, job, tables):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="job-")
    read = read_scopes if job in jobs.SCOPED_JOBS else read_table_version
    run = (jobs.SCOPED_JOBS | jobs.TABLE_JOBS)[job]
    run(spark, root, out)
    first = [rows(read(spark, os.path.join(out, t))) for t in tables]
    run(spark, root, out)
    assert all(first)
    assert [rows(read(spark, os.path.join(out, t))) for t in tables] == first


@pytest.mark.parametrize("job", ["scored_league_settings", "current_settings"])
def test_settings_jobs_warn_of_weights_and_can_be_rerun(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="settings-")
    tables = []
    for _ in range(2):
        with pytest.warns(UserWarning, match="do not sum to 1"):
            tables.append(rows(jobs.SCOPED_JOBS[job](spark, root, out)))
    assert tables[0] and tables[0] == tables[1]


def test_whole_table_jobs_refuse_scopes():
    with pytest.raises(SystemExit, match="always writes its whole table"):
        jobs.main(["offer_status", "tables", "out", "1:2020"])
