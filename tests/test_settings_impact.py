"""What leagues' own settings change, on two small leagues worked out by hand."""

from __future__ import annotations

import math

from rosterscope.plans import trades
from rosterscope.sources.tables import SCHEMAS
from tests import fixtures as fx


def test_changed_scores_and_flipped_verdicts(spark, tmp_path):
    quotes, stats = fx.sheets(spark)
    # League 2 has one player without a rating: no classic score, 625 by percentile.
    lone = fx.sheets(spark, league_id=2, quotes=[("q01", "Att", "Nord", 5.0, 5.0)],
                     stats=[("q01", "Att", "Nord", 10, None, 0, 0, 0, 0, 0, 0)])
    offers, legs = fx.legs_for(spark, {t: fx.GOLDEN_TRADES[t] for t in (1, 2, 6)})
    weights = (0.30, 0.25, 0.20, 0.15, 0.10)
    settings = [(1, 1, 2024, "classic", *weights, 600, 700, 800, 450, None, fx.LOADED),
                (2, 2, 2024, "percentile", *weights, 600, 700, 800, 900, None, fx.LOADED)]
    tables = {"quote_sheets": quotes.union(lone[0]), "stat_sheets": stats.union(lone[1]),
              "trade_offers": offers, "trade_legs": legs,
              "league_settings": spark.createDataFrame(settings, SCHEMAS["league_settings"])}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    got = {r["league_id"]: r for r in trades.settings_impact(spark, str(tmp_path)).collect()}
    # Half the forwards' scale halves p08 (879.75) and p09 (342.9); only trade 6 was fair with p08.
    first = got[1]
    assert (first["mode"], first["n_rows"], first["n_changed"], first["n_verdicts_flipped"]) == (
        "classic", 10, 2, 1)
    assert math.isclose(first["mean_abs_change"], (879.75 + 342.9) / 2 / 10, abs_tol=1e-9)
    second = got[2]
    assert (second["n_rows"], second["n_changed"], second["mean_abs_change"],
            second["n_verdicts_flipped"]) == (1, 1, None, 0)
