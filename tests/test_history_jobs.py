"""The jobs for verdicts at proposal and player holders commit tables that readers find."""

from __future__ import annotations

import os

from rosterscope.plans import jobs
from rosterscope.plans.versions import read_table_version


def test_history_jobs_write_their_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    verdicts = jobs.write_proposal_verdicts(spark, root, str(tmp_path / "verdicts"))
    assert verdicts.count() == verdicts.select("trade_id").distinct().count() > 0
    jobs.write_player_holders(spark, root, str(tmp_path / "players"))
    replayed = read_table_version(spark, str(tmp_path / "players" / "trades"))
    holders = read_table_version(spark, str(tmp_path / "players" / "holders"))
    assert replayed.where("applied").count() > 0
    assert holders.count() == holders.select("league_id", "season", "name").distinct().count() > 0
