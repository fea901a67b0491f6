"""Small leagues built by the tests; every row is made up.

``golden`` is a ten-player league whose expected scores were worked out by hand from
the scoring rules: tied measures, capped continuity (p03), a team conflict (p04), no
appearances (p05), a role conflict (p07), a lone unknown role (p10) and one unmatched
row on each sheet (p11, p12).
"""

from __future__ import annotations

import datetime as dt

from rosterscope.sources.tables import SCHEMAS

LOADED = dt.datetime(2024, 8, 1, 12, 0, 0)

GOLDEN_QUOTES = [  # name, role, team, quote, market_value
    ("p01", "Por", "Nord", 15.0, 60.0),
    ("p02", "Por", "Sud", 8.0, 20.0),
    ("p03", "Dif", "Nord", 15.0, 60.0),
    ("p04", "Dif", "Est", 6.0, 10.0),
    ("p05", "Dif", "Sud", 1.0, 1.0),
    ("p06", "Cen", "Est", 28.0, 150.0),
    ("p07", "Att", "Sud", 12.0, 40.0),
    ("p08", "Att", "Nord", 40.0, 300.0),
    ("p09", "Att", "Est", 20.0, 90.0),
    ("p10", "X", "Sud", 10.0, 25.0),
    ("p11", "Cen", "Nord", 50.0, 500.0),
]

GOLDEN_STATS = [  # name, role, team, appearances, fantasy_avg, goals, assists, yellows, reds, pens_saved, pens_taken
    ("p01", "Por", "Nord", 25, 5.5, 0, 0, 1, 0, 2, 0),
    ("p02", "Por", "Sud", 10, 4.75, 1, 1, 2, 1, 0, 1),
    ("p03", "Dif", "Nord", 30, 6.5, 3, 2, 5, 0, 0, 1),
    ("p04", "Dif", "Sud", 20, 5.75, 0, 1, 7, 1, 1, 0),
    ("p05", "Dif", "Sud", 0, 0.0, 0, 0, 0, 0, 0, 0),
    ("p06", "Cen", "Est", 24, 7.25, 8, 6, 3, 0, 0, 3),
    ("p07", "Cen", "Sud", 20, 6.5, 2, 3, 4, 1, 1, 0),
    ("p08", "Att", "Nord", 25, 8.5, 18, 4, 2, 0, 0, 5),
    ("p09", "Att", "Est", 15, 6.5, 5, 1, 1, 1, 1, 0),
    ("p10", "X", "Sud", 12, 6.0, 2, 0, 0, 0, 0, 0),
    ("p12", "Att", "Est", 38, 9.0, 30, 9, 0, 0, 0, 9),
]

# name -> pct_value, pct_avg, pct_quote, pct_apps, bonus_raw, bonus_norm, continuity,
#         base_score, classic score, percentile score
GOLDEN_EXPECTED = {
    "p01": (0.65, 0.3, 0.65, 0.85, 15, 1, 1, 0.6275, 376.5, 1000),
    "p02": (0.3, 0.2, 0.3, 0.2, 5, 0, 0.4, 0.23, 55.2, 625),
    "p03": (0.65, 0.7, 0.65, 1, 14, 1, 1, 0.75, 525, 1000),
    "p04": (0.2, 0.4, 0.2, 0.55, -10.5, 0, 0.8, 0.2825, 158.2, 750),
    "p05": (0.1, 0.1, 0.1, 0.1, 0, 0.428571, 0, 0.132857, 0, 500),
    "p06": (0.9, 0.9, 0.9, 0.7, 51.5, 1, 0.96, 0.88, 675.84, 1000),
    "p07": (0.5, 0.7, 0.5, 0.55, 11, 0, 0.8, 0.5075, 324.8, 625),
    "p08": (1, 1, 1, 0.85, 61, 1, 1, 0.9775, 879.75, 1000),
    "p09": (0.8, 0.7, 0.8, 0.4, 14, 0, 0.6, 0.635, 342.9, 625),
    "p10": (0.4, 0.5, 0.4, 0.3, 5, 0, 0.48, 0.37, 133.2, 625),
}

# trade_id -> (side A names, side B names, total A, total B, gap_pct, valid), classic mode
GOLDEN_TRADES = {
    1: (["p03"], ["p01", "p04"], 525, 534.7, 1.830707, True),
    2: (["p08"], ["p06"], 879.75, 675.84, 26.216419, False),
    3: (["p06", "p06"], ["p06"], 675.84, 675.84, 0, True),
    4: (["p05"], ["p05"], 0, 0, 0, True),
    5: (["p05"], ["p02"], 0, 55.2, 200, False),
    6: (["p08"], ["p06", "p04", "p10"], 879.75, 967.24, 9.473792, True),
}


def quote_rows(rows, league_id=1, season=2024, upload_id=10):
    return [(upload_id, league_id, season, "quotes.xlsx", i + 1, *r, LOADED)
            for i, r in enumerate(rows)]


def stat_rows(rows, league_id=1, season=2024, upload_id=20):
    return [(upload_id, league_id, season, "stats.xlsx", i + 1, n, role, team, *rest, LOADED)
            for i, (n, role, team, *rest) in enumerate(rows)]


def sheets(spark, quotes=GOLDEN_QUOTES, stats=GOLDEN_STATS, **scope):
    q = spark.createDataFrame(quote_rows(quotes, **scope), SCHEMAS["quote_sheets"])
    s = spark.createDataFrame(stat_rows(stats, **scope), SCHEMAS["stat_sheets"])
    return q, s


def legs_for(spark, trades, league_id=1, season=2024):
    offers, legs = [], []
    for tid, (a, b, *_) in trades.items():
        offers.append((tid, league_id, season, "Team A", "Team B", LOADED, LOADED))
        for side, names in (("A", a), ("B", b)):
            for slot, name in enumerate(names, start=1):
                legs.append((tid, side, slot, name))
    return (spark.createDataFrame(offers, SCHEMAS["trade_offers"]),
            spark.createDataFrame(legs, SCHEMAS["trade_legs"]))
