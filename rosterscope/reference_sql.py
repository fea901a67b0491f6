"""DuckDB SQL stating what several jobs return, over views named like the tables.

Written with plain windows and joins, independently of the Spark operators, so tests
can compare the distributed plans against a straightforward single-engine statement.
Double literals use exponent notation (``0.30e0``) so both engines do float arithmetic.
NaN is detected through a string cast: DuckDB may fold ``isnan`` to false from Parquet
column statistics that do not record NaN.
"""

# Current uploads, the exact-name join and every scoring ingredient, default weights.
SCORING_CTES = """
quote_uploads AS (
  SELECT league_id, season, upload_id, max(loaded_at) AS loaded_at, min(source_file) AS source_file,
         count(*) AS n_rows
  FROM quote_sheets GROUP BY league_id, season, upload_id),
stat_uploads AS (
  SELECT league_id, season, upload_id, max(loaded_at) AS loaded_at, min(source_file) AS source_file,
         count(*) AS n_rows
  FROM stat_sheets GROUP BY league_id, season, upload_id),
quote_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
                                              ORDER BY loaded_at DESC, upload_id DESC) AS rn
                 FROM quote_uploads) WHERE rn = 1),
stat_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
                                              ORDER BY loaded_at DESC, upload_id DESC) AS rn
                 FROM stat_uploads) WHERE rn = 1),
q AS (
  SELECT league_id, season, row_ord, name, team, role AS quote_role,
         CASE WHEN lower(CAST(quote AS VARCHAR)) LIKE '%nan' THEN NULL ELSE quote END AS quote,
         CASE WHEN lower(CAST(market_value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE market_value END AS market_value
  FROM quote_sheets WHERE upload_id IN (SELECT upload_id FROM quote_current)),
s AS (
  SELECT league_id, season, row_ord, name, role, team AS stat_team, appearances,
         CASE WHEN lower(CAST(fantasy_avg AS VARCHAR)) LIKE '%nan' THEN NULL ELSE fantasy_avg END AS fantasy_avg,
         goals, assists, yellows, reds, pens_saved, pens_taken
  FROM stat_sheets WHERE upload_id IN (SELECT upload_id FROM stat_current)),
joined AS (
  SELECT q.league_id, q.season, q.row_ord AS quote_row_ord, s.row_ord AS stat_row_ord, q.name,
         s.role, q.team, q.quote, q.market_value, s.appearances, s.fantasy_avg, s.goals,
         s.assists, s.yellows, s.reds, s.pens_saved, s.pens_taken, q.quote_role, s.stat_team
  FROM q JOIN s ON q.league_id = s.league_id AND q.season = s.season
                AND q.name IS NOT DISTINCT FROM s.name),
ranked AS (
  SELECT *,
    CASE WHEN market_value IS NOT NULL THEN
      (rank() OVER (PARTITION BY league_id, season ORDER BY market_value NULLS LAST) - 1
       + (count(*) OVER (PARTITION BY league_id, season, market_value) + 1) / 2e0)
      / count(market_value) OVER (PARTITION BY league_id, season) END AS pct_value,
    CASE WHEN fantasy_avg IS NOT NULL THEN
      (rank() OVER (PARTITION BY league_id, season ORDER BY fantasy_avg NULLS LAST) - 1
       + (count(*) OVER (PARTITION BY league_id, season, fantasy_avg) + 1) / 2e0)
      / count(fantasy_avg) OVER (PARTITION BY league_id, season) END AS pct_avg,
    CASE WHEN quote IS NOT NULL THEN
      (rank() OVER (PARTITION BY league_id, season ORDER BY quote NULLS LAST) - 1
       + (count(*) OVER (PARTITION BY league_id, season, quote) + 1) / 2e0)
      / count(quote) OVER (PARTITION BY league_id, season) END AS pct_quote,
    CASE WHEN appearances IS NOT NULL THEN
      (rank() OVER (PARTITION BY league_id, season ORDER BY appearances NULLS LAST) - 1
       + (count(*) OVER (PARTITION BY league_id, season, appearances) + 1) / 2e0)
      / count(appearances) OVER (PARTITION BY league_id, season) END AS pct_apps,
    CASE role
      WHEN 'Por' THEN 10e0 * goals + 3e0 * assists + 8e0 * pens_saved + -1e0 * yellows + -6e0 * reds
      WHEN 'Dif' THEN 5e0 * goals + 3e0 * assists + 1e0 * pens_saved + 0.5e0 * pens_taken
                      + -1.5e0 * yellows + -4e0 * reds
      WHEN 'Cen' THEN 4e0 * goals + 3e0 * assists + 3e0 * pens_saved + 2e0 * pens_taken
                      + -1.5e0 * yellows + -3e0 * reds
      ELSE 2.5e0 * goals + 2.5e0 * assists + 4e0 * pens_saved + 2e0 * pens_taken
           + -2e0 * yellows + -3e0 * reds
    END AS bonus_raw,
    CASE WHEN appearances IS NOT NULL THEN least(appearances / 25e0, 1e0) END AS continuity
  FROM joined),
normed AS (
  SELECT *,
    CASE WHEN role IS NULL THEN 0e0
         WHEN max(bonus_raw) OVER g IS NULL OR max(bonus_raw) OVER g = min(bonus_raw) OVER g THEN 0e0
         ELSE (bonus_raw - min(bonus_raw) OVER g) / (max(bonus_raw) OVER g - min(bonus_raw) OVER g)
    END AS bonus_norm
  FROM ranked WINDOW g AS (PARTITION BY league_id, season, role)),
features AS (
  SELECT *, 0.30e0 * pct_value + 0.25e0 * pct_avg + 0.20e0 * pct_quote + 0.15e0 * pct_apps
            + 0.10e0 * bonus_norm AS base_score
  FROM normed),
classic AS (
  SELECT *, CASE WHEN role IS NULL THEN 0e0
                 ELSE base_score * (CASE role WHEN 'Por' THEN 600e0 WHEN 'Dif' THEN 700e0
                                              WHEN 'Cen' THEN 800e0 WHEN 'Att' THEN 900e0
                                              ELSE 750e0 END) * continuity END AS score
  FROM features),
px AS (
  SELECT *, CASE WHEN role IS NOT NULL THEN base_score * continuity END AS x FROM features),
percentile AS (
  SELECT * EXCLUDE (x, r, role_rows),
    CASE WHEN role IS NULL THEN 0e0 WHEN role_rows = 1 THEN 625e0
         WHEN x IS NOT NULL THEN 250e0 + r * 750e0 END AS score
  FROM (SELECT *,
          count(*) OVER (PARTITION BY league_id, season, role) AS role_rows,
          (rank() OVER (PARTITION BY league_id, season, role ORDER BY x NULLS LAST) - 1
           + (count(*) OVER (PARTITION BY league_id, season, role, x) + 1) / 2e0)
          / count(x) OVER (PARTITION BY league_id, season, role) AS r
        FROM px))
"""

TRADE_CTES = """
legs AS (SELECT DISTINCT ON (trade_id, side, slot) * FROM trade_legs ORDER BY trade_id, side, slot),
names AS (
  SELECT DISTINCT l.trade_id, l.side, l.name, o.league_id, o.season
  FROM trade_legs l JOIN offers o USING (trade_id)
  WHERE l.name IS NOT NULL AND l.name <> '' AND l.side IN ('A', 'B')),
resolved AS (
  SELECT n.*, c.score, c.market_value, c.quote_row_ord
  FROM names n LEFT JOIN classic c
    ON c.league_id = n.league_id AND c.season = n.season AND c.name = n.name),
side_totals AS (
  SELECT trade_id, side, league_id, season, count(DISTINCT name) AS n_names,
         count(quote_row_ord) AS n_rows, coalesce(sum(score), 0e0) AS total_score,
         avg(market_value) AS mean_value
  FROM resolved GROUP BY trade_id, side, league_id, season),
slot_counts AS (
  SELECT trade_id, side, count(DISTINCT slot) AS n_slots FROM legs
  WHERE name IS NOT NULL AND name <> '' GROUP BY trade_id, side),
unknown AS (
  SELECT DISTINCT l.trade_id FROM legs l JOIN offers o USING (trade_id)
  WHERE l.name IS NOT NULL AND l.name <> ''
    AND NOT EXISTS (SELECT 1 FROM classic c WHERE c.league_id = o.league_id
                    AND c.season = o.season AND c.name = l.name)),
judged AS (
  SELECT a.trade_id, a.league_id, a.season, a.total_score AS total_a, b.total_score AS total_b,
         a.mean_value AS mean_value_a, b.mean_value AS mean_value_b,
         CASE WHEN (a.total_score + b.total_score) / 2e0 = 0 THEN 0e0
              ELSE abs(a.total_score - b.total_score) / ((a.total_score + b.total_score) / 2e0) * 100e0
         END AS gap_pct,
         a.trade_id NOT IN (SELECT trade_id FROM unknown)
           AND a.trade_id NOT IN (SELECT trade_id FROM slot_counts WHERE n_slots > 7) AS well_formed
  FROM side_totals a JOIN side_totals b ON a.trade_id = b.trade_id AND a.side = 'A' AND b.side = 'B'),
evaluated AS (
  SELECT *, CASE WHEN well_formed THEN gap_pct <= 10e0 END AS valid FROM judged)
"""

# Deduplicated offers and each offer's current status.
OFFER_CTES = """
offers AS (SELECT DISTINCT ON (trade_id) * FROM trade_offers ORDER BY trade_id),
status AS (
  SELECT trade_id, arg_max(status, (changed_at, update_id)) AS status,
         max(changed_at) AS changed_at, count(DISTINCT update_id) AS n_updates,
         max(received_at) AS last_received_at
  FROM offer_updates GROUP BY trade_id)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


CURRENT_SHEET_UPLOADS = _with(SCORING_CTES) + """
SELECT u.league_id, u.season, 'quotes' AS kind, c.upload_id, c.source_file, c.loaded_at, c.n_rows,
       count(*) AS n_uploads
FROM quote_uploads u JOIN quote_current c USING (league_id, season)
GROUP BY ALL
UNION ALL
SELECT u.league_id, u.season, 'stats', c.upload_id, c.source_file, c.loaded_at, c.n_rows, count(*)
FROM stat_uploads u JOIN stat_current c USING (league_id, season)
GROUP BY ALL
"""

JOIN_SHEETS = _with(SCORING_CTES) + """
SELECT league_id, season, quote_row_ord, stat_row_ord, name, role, team, quote, market_value,
       appearances, fantasy_avg, goals, assists, yellows, reds, pens_saved, pens_taken
FROM joined
"""

SCORING_FEATURES = _with(SCORING_CTES) + """
SELECT league_id, season, quote_row_ord, stat_row_ord, name, role, pct_value, pct_avg, pct_quote,
       pct_apps, bonus_raw, bonus_norm, continuity, base_score
FROM features
"""

SCORED_COLUMNS_SQL = """league_id, season, quote_row_ord, stat_row_ord, name, role, team, quote,
       market_value, fantasy_avg, appearances, continuity, base_score, score"""

SCORE_PLAYERS_CLASSIC = _with(SCORING_CTES) + f"SELECT {SCORED_COLUMNS_SQL} FROM classic"
SCORE_PLAYERS_PERCENTILE = _with(SCORING_CTES) + f"SELECT {SCORED_COLUMNS_SQL} FROM percentile"


def _leaderboard(source: str, where: str = "TRUE") -> str:
    return _with(SCORING_CTES) + f"""
SELECT league_id, season, position, name, role, team,
       round_even(score * 100e0, 0) / 100e0 AS score, market_value, fantasy_avg, quote, appearances,
       round_even(continuity * 1000e0, 0) / 1000e0 AS continuity
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
                                   ORDER BY score DESC NULLS LAST, quote_row_ord, stat_row_ord)
                 AS position
      FROM {source} WHERE {where})
WHERE position <= 100
"""


LEADERBOARD = _leaderboard("classic")
LEADERBOARD_PERCENTILE = _leaderboard("percentile")
LEADERBOARD_FILTERED = _leaderboard("classic", "role IN ('Dif', 'Cen') AND appearances >= 20")

VALUE_RATIO_SQL = """CASE WHEN score IS NULL OR market_value IS NULL THEN NULL
            WHEN market_value <> 0 THEN score / market_value
            WHEN score > 0 THEN 'Infinity'::DOUBLE WHEN score < 0 THEN '-Infinity'::DOUBLE END"""

VALUE_RATIOS = _with(SCORING_CTES) + f"""
SELECT league_id, season, quote_row_ord, stat_row_ord, name, role, team, score, market_value,
       {VALUE_RATIO_SQL} AS value_ratio
FROM classic
"""

UNDERVALUED_PLAYERS = _with(SCORING_CTES) + f"""
SELECT league_id, season, position, name, role, team, round_even(score * 100e0, 0) / 100e0 AS score,
       market_value, round_even(value_ratio * 1000e0, 0) / 1000e0 AS value_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
                                   ORDER BY value_ratio DESC NULLS LAST, quote_row_ord, stat_row_ord)
                 AS position
      FROM (SELECT *, {VALUE_RATIO_SQL} AS value_ratio FROM classic))
WHERE position <= 20
"""

FILTER_DOMAINS = _with(SCORING_CTES) + """
SELECT league_id, season, list_sort(list_distinct(list(role))) AS roles,
       list_sort(list_distinct(list(team))) AS teams, max(appearances) AS max_appearances
FROM classic GROUP BY league_id, season
"""

ROLE_SUMMARY = _with(SCORING_CTES) + """
SELECT league_id, season, role, round_even(avg(score) * 10e0, 0) / 10e0 AS mean_score,
       round_even(min(score) * 10e0, 0) / 10e0 AS min_score,
       round_even(max(score) * 10e0, 0) / 10e0 AS max_score
FROM percentile WHERE role IS NOT NULL GROUP BY league_id, season, role
"""

LEAGUE_SUMMARY = _with(SCORING_CTES) + """
SELECT league_id, season, count(*) AS n_rows,
       round_even(avg(score) * 100e0, 0) / 100e0 AS mean_score,
       round_even(max(score) * 100e0, 0) / 100e0 AS max_score,
       round_even(min(score) * 100e0, 0) / 100e0 AS min_score,
       arg_min_null(name, (-score, quote_row_ord, stat_row_ord)) FILTER (WHERE score IS NOT NULL)
         AS best_name,
       count(DISTINCT team) AS n_teams,
       count(*) FILTER (WHERE role = 'Por') AS keepers,
       count(*) FILTER (WHERE role IS DISTINCT FROM 'Por') AS outfield
FROM classic GROUP BY league_id, season
"""

ROLE_STATS = _with(SCORING_CTES) + """
SELECT league_id, season, role, count(score) AS n_scores,
       round_even(avg(score) * 100e0, 0) / 100e0 AS mean_score,
       round_even(stddev_samp(score) * 100e0, 0) / 100e0 AS std_score,
       round_even(min(score) * 100e0, 0) / 100e0 AS min_score,
       round_even(max(score) * 100e0, 0) / 100e0 AS max_score,
       round_even(avg(market_value) * 100e0, 0) / 100e0 AS mean_value,
       round_even(avg(fantasy_avg) * 100e0, 0) / 100e0 AS mean_avg
FROM classic WHERE role IS NOT NULL GROUP BY league_id, season, role
"""

ROLE_RANGES = _with(SCORING_CTES) + """
SELECT league_id, season, role, round_even(min(score) * 100e0, 0) / 100e0 AS min_score,
       round_even(max(score) * 100e0, 0) / 100e0 AS max_score,
       round_even(avg(score) * 100e0, 0) / 100e0 AS mean_score,
       round_even((max(score) - min(score)) * 100e0, 0) / 100e0 AS score_range
FROM percentile WHERE role IS NOT NULL GROUP BY league_id, season, role
"""

ROLE_COMPARABILITY = _with(SCORING_CTES) + """
SELECT league_id, season, count(*) AS n_roles, avg(r) AS range_mean, stddev_samp(r) AS range_std,
       coalesce(stddev_samp(r) < 0.2e0 * avg(r), false) AS comparable
FROM (SELECT league_id, season, role, max(score) - min(score) AS r FROM percentile
      WHERE role IS NOT NULL AND score IS NOT NULL GROUP BY league_id, season, role)
GROUP BY league_id, season
"""

CLUB_STRENGTH = _with(SCORING_CTES) + """
SELECT league_id, season, team, count(*) AS n_rows, coalesce(sum(score), 0e0) AS total_score,
       avg(score) AS mean_score,
       arg_min_null(name, (-score, quote_row_ord, stat_row_ord)) FILTER (WHERE score IS NOT NULL)
         AS best_name
FROM classic WHERE team IS NOT NULL GROUP BY league_id, season, team
"""

SEASON_TOP_PLAYERS = _with(SCORING_CTES) + """
SELECT season, position, league_id, name, role, team, round_even(score * 100e0, 0) / 100e0 AS score
FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY score DESC, league_id,
                                   quote_row_ord, stat_row_ord) AS position
      FROM classic WHERE score IS NOT NULL)
WHERE position <= 100
"""

UNMATCHED_SHEET_ROWS = _with(SCORING_CTES) + """
SELECT league_id, season, 'quotes' AS kind, upload_id, row_ord, name FROM quote_sheets x
WHERE upload_id IN (SELECT upload_id FROM quote_current)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.league_id = x.league_id AND s.season = x.season
                  AND s.name IS NOT DISTINCT FROM x.name)
UNION ALL
SELECT league_id, season, 'stats', upload_id, row_ord, name FROM stat_sheets x
WHERE upload_id IN (SELECT upload_id FROM stat_current)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.league_id = x.league_id AND q.season = x.season
                  AND q.name IS NOT DISTINCT FROM x.name)
"""

SHEET_ATTRIBUTE_CONFLICTS = _with(SCORING_CTES) + """
SELECT league_id, season, quote_row_ord, stat_row_ord, name, quote_role, role AS stat_role,
       team AS quote_team, stat_team, quote_role IS DISTINCT FROM role AS role_differs,
       team IS DISTINCT FROM stat_team AS team_differs
FROM joined
WHERE quote_role IS DISTINCT FROM role OR team IS DISTINCT FROM stat_team
"""

REPEATED_SHEET_NAMES = """
SELECT upload_id, name, 'quotes' AS kind, min(league_id) AS league_id, min(season) AS season,
       count(*) AS n_rows, min(row_ord) AS first_row_ord
FROM quote_sheets WHERE name IS NOT NULL GROUP BY upload_id, name HAVING count(*) >= 2
UNION ALL
SELECT upload_id, name, 'stats', min(league_id), min(season), count(*), min(row_ord)
FROM stat_sheets WHERE name IS NOT NULL GROUP BY upload_id, name HAVING count(*) >= 2
"""

CURRENT_LEAGUE_SETTINGS = """
SELECT league_id, season, c.setting_id, c.mode, c.w_value, c.w_avg, c.w_quote, c.w_apps, c.w_bonus,
       c.scale_por, c.scale_dif, c.scale_cen, c.scale_att, coalesce(c.max_gap_pct, 10e0) AS max_gap_pct,
       c.w_value + c.w_avg + c.w_quote + c.w_apps + c.w_bonus AS weight_sum,
       abs(c.w_value + c.w_avg + c.w_quote + c.w_apps + c.w_bonus - 1e0) > 1e-9 AS weights_warning,
       n_versions
FROM (SELECT league_id, season, arg_max(league_settings, (updated_at, setting_id)) AS c,
             count(*) AS n_versions
      FROM league_settings GROUP BY league_id, season)
"""

TRADE_SIDE_TOTALS = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
SELECT trade_id, side, league_id, season, n_names, n_rows, total_score, mean_value FROM side_totals
"""

EVALUATE_TRADES = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
SELECT trade_id, league_id, season, total_a, total_b, mean_value_a, mean_value_b, gap_pct,
       well_formed, valid
FROM evaluated
"""

TRADE_STATUS_CURRENT = _with(OFFER_CTES) + """
SELECT trade_id, status, changed_at, n_updates, last_received_at FROM status
"""

OPEN_OFFERS = _with(OFFER_CTES) + """
SELECT o.trade_id, o.league_id, o.season, o.from_team, o.to_team, o.proposed_at,
       s.status AS last_status
FROM offers o LEFT JOIN status s USING (trade_id)
WHERE s.status IS NULL OR s.status = 'countered'
"""

OFFER_ARRIVAL_DELAYS = _with(OFFER_CTES) + """
SELECT league_id, season, count(*) AS n_offers,
       max(floor((epoch_us(received_at) - epoch_us(proposed_at)) / 1e6)::BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us(proposed_at)) / 1e6) > 86400)
         AS n_late_1d,
       count(*) FILTER (WHERE received_at < proposed_at) AS n_early
FROM offers GROUP BY league_id, season
"""

DELIVERY_DUPLICATES_REPORT = """
SELECT 'trade_offers' AS feed, (SELECT count(*) FROM trade_offers) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_offers)) AS n_distinct,
       (SELECT count(*) FROM trade_offers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_offers))
         AS n_repeats,
       (SELECT count(DISTINCT trade_id) FROM trade_offers) AS n_keys
UNION ALL
SELECT 'trade_legs', (SELECT count(*) FROM trade_legs),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_legs)),
       (SELECT count(*) FROM trade_legs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_legs)),
       (SELECT count(*) FROM (SELECT DISTINCT trade_id, side, slot FROM trade_legs))
UNION ALL
SELECT 'offer_updates', (SELECT count(*) FROM offer_updates),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM offer_updates)),
       (SELECT count(*) FROM offer_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offer_updates)),
       (SELECT count(DISTINCT update_id) FROM offer_updates)
"""

MOST_REQUESTED_PLAYERS = _with(OFFER_CTES, """
names AS (
  SELECT DISTINCT l.trade_id, l.side, l.name, o.league_id, o.season
  FROM trade_legs l JOIN offers o USING (trade_id)
  WHERE l.name IS NOT NULL AND l.name <> '' AND l.side IN ('A', 'B'))""") + """
SELECT league_id, season, position, name, n_trades, n_side_a, n_side_b
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY n_trades DESC, name)
                 AS position
      FROM (SELECT league_id, season, name, count(DISTINCT trade_id) AS n_trades,
                   count(*) FILTER (WHERE side = 'A') AS n_side_a,
                   count(*) FILTER (WHERE side = 'B') AS n_side_b
            FROM names GROUP BY league_id, season, name))
WHERE position <= 10
"""

ALL = {
    "current_sheet_uploads": CURRENT_SHEET_UPLOADS,
    "join_sheets": JOIN_SHEETS,
    "scoring_features": SCORING_FEATURES,
    "score_players_classic": SCORE_PLAYERS_CLASSIC,
    "score_players_percentile": SCORE_PLAYERS_PERCENTILE,
    "current_league_settings": CURRENT_LEAGUE_SETTINGS,
    "leaderboard": LEADERBOARD,
    "leaderboard_percentile": LEADERBOARD_PERCENTILE,
    "leaderboard_filtered": LEADERBOARD_FILTERED,
    "value_ratios": VALUE_RATIOS,
    "undervalued_players": UNDERVALUED_PLAYERS,
    "filter_domains": FILTER_DOMAINS,
    "role_summary": ROLE_SUMMARY,
    "league_summary": LEAGUE_SUMMARY,
    "role_stats": ROLE_STATS,
    "role_ranges": ROLE_RANGES,
    "role_comparability": ROLE_COMPARABILITY,
    "club_strength": CLUB_STRENGTH,
    "season_top_players": SEASON_TOP_PLAYERS,
    "unmatched_sheet_rows": UNMATCHED_SHEET_ROWS,
    "sheet_attribute_conflicts": SHEET_ATTRIBUTE_CONFLICTS,
    "repeated_sheet_names": REPEATED_SHEET_NAMES,
    "trade_side_totals": TRADE_SIDE_TOTALS,
    "evaluate_trades": EVALUATE_TRADES,
    "trade_status_current": TRADE_STATUS_CURRENT,
    "open_offers": OPEN_OFFERS,
    "offer_arrival_delays": OFFER_ARRIVAL_DELAYS,
    "delivery_duplicates_report": DELIVERY_DUPLICATES_REPORT,
    "most_requested_players": MOST_REQUESTED_PLAYERS,
}


SHEET_QUALITY_REPORT = """
WITH qr AS (
  SELECT upload_id, sum(n) AS repeated_name_rows FROM (
    SELECT upload_id, name, count(*) AS n FROM quote_sheets WHERE name IS NOT NULL
    GROUP BY upload_id, name HAVING count(*) > 1) GROUP BY upload_id),
sr AS (
  SELECT upload_id, sum(n) AS repeated_name_rows FROM (
    SELECT upload_id, name, count(*) AS n FROM stat_sheets WHERE name IS NOT NULL
    GROUP BY upload_id, name HAVING count(*) > 1) GROUP BY upload_id)
SELECT q.upload_id, 'quotes' AS kind, min(league_id) AS league_id, min(season) AS season,
       count(*) AS n_rows, count(*) FILTER (WHERE name IS NULL) AS null_names,
       count(*) FILTER (WHERE name IS NOT NULL AND name <> trim(name, ' ')) AS padded_names,
       coalesce(min(qr.repeated_name_rows), 0) AS repeated_name_rows,
       count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('Por', 'Dif', 'Cen', 'Att'))
         AS unknown_roles,
       count(*) FILTER (WHERE role IS NULL) AS null_roles,
       count(*) FILTER (WHERE quote IS NULL OR market_value IS NULL
                        OR lower(CAST(quote AS VARCHAR)) LIKE '%nan'
                        OR lower(CAST(market_value AS VARCHAR)) LIKE '%nan') AS missing_measures,
       count(*) FILTER (WHERE market_value = 0) AS zero_prices
FROM quote_sheets q LEFT JOIN qr USING (upload_id) GROUP BY q.upload_id
UNION ALL
SELECT s.upload_id, 'stats', min(league_id), min(season), count(*),
       count(*) FILTER (WHERE name IS NULL),
       count(*) FILTER (WHERE name IS NOT NULL AND name <> trim(name, ' ')),
       coalesce(min(sr.repeated_name_rows), 0),
       count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('Por', 'Dif', 'Cen', 'Att')),
       count(*) FILTER (WHERE role IS NULL),
       count(*) FILTER (WHERE appearances IS NULL OR fantasy_avg IS NULL
                        OR lower(CAST(fantasy_avg AS VARCHAR)) LIKE '%nan' OR goals IS NULL
                        OR assists IS NULL OR yellows IS NULL OR reds IS NULL
                        OR pens_saved IS NULL OR pens_taken IS NULL),
       NULL::BIGINT
FROM stat_sheets s LEFT JOIN sr USING (upload_id) GROUP BY s.upload_id
"""

SHEET_REVISION_DIFF = _with(SCORING_CTES) + """
, ranked_uploads AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season
                               ORDER BY loaded_at DESC, upload_id DESC) AS r,
         count(*) OVER (PARTITION BY league_id, season) AS n_up
  FROM quote_uploads),
picked AS (
  SELECT x.league_id, x.season, x.name, u.r,
         arg_min_null(CASE WHEN lower(CAST(x.quote AS VARCHAR)) LIKE '%nan' THEN NULL ELSE x.quote END,
                      x.row_ord) AS quote,
         arg_min_null(CASE WHEN lower(CAST(x.market_value AS VARCHAR)) LIKE '%nan' THEN NULL
                      ELSE x.market_value END, x.row_ord) AS market_value
  FROM quote_sheets x JOIN ranked_uploads u USING (upload_id)
  WHERE u.r <= 2 AND u.n_up >= 2 AND x.name IS NOT NULL
  GROUP BY x.league_id, x.season, x.name, u.r),
nw AS (SELECT * FROM picked WHERE r = 1),
od AS (SELECT * FROM picked WHERE r = 2)
SELECT coalesce(nw.league_id, od.league_id) AS league_id, coalesce(nw.season, od.season) AS season,
       coalesce(nw.name, od.name) AS name,
       CASE WHEN od.name IS NULL THEN 'added' WHEN nw.name IS NULL THEN 'removed'
            ELSE 'repriced' END AS change,
       od.quote AS old_quote, nw.quote AS new_quote, od.market_value AS old_market_value,
       nw.market_value AS new_market_value
FROM nw FULL OUTER JOIN od ON nw.league_id = od.league_id AND nw.season = od.season
                          AND nw.name = od.name
WHERE od.name IS NULL OR nw.name IS NULL
   OR nw.quote IS DISTINCT FROM od.quote OR nw.market_value IS DISTINCT FROM od.market_value
"""

TEAM_TRADE_ACTIVITY = _with(OFFER_CTES) + """
, flows AS (
  SELECT o.league_id, o.season, o.from_team AS team, true AS sent,
         s.status IS NOT DISTINCT FROM 'accepted' AS acc
  FROM offers o LEFT JOIN status s USING (trade_id)
  UNION ALL
  SELECT o.league_id, o.season, o.to_team, false, s.status IS NOT DISTINCT FROM 'accepted'
  FROM offers o LEFT JOIN status s USING (trade_id))
SELECT league_id, season, team, count(*) FILTER (WHERE sent) AS sent,
       count(*) FILTER (WHERE NOT sent) AS received,
       count(*) FILTER (WHERE sent AND acc) AS accepted_sent,
       count(*) FILTER (WHERE NOT sent AND acc) AS accepted_received
FROM flows WHERE team IS NOT NULL GROUP BY league_id, season, team
"""

ACCEPTED_UNFAIR_TRADES = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
SELECT e.trade_id, e.league_id, e.season, o.from_team, o.to_team, e.total_a, e.total_b, e.gap_pct,
       s.changed_at AS accepted_at
FROM evaluated e JOIN status s USING (trade_id) JOIN offers o USING (trade_id)
WHERE s.status = 'accepted' AND e.valid = false
"""

LEAGUE_TRADE_FAIRNESS = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
SELECT o.league_id, o.season, count(*) AS n_offers, count(e.trade_id) AS n_judged,
       count(*) FILTER (WHERE e.well_formed) AS n_well_formed,
       count(*) FILTER (WHERE e.valid) AS n_valid,
       avg(e.gap_pct) FILTER (WHERE e.well_formed) AS mean_gap_pct,
       count(*) FILTER (WHERE s.status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE s.status = 'accepted' AND e.valid) AS n_accepted_valid
FROM offers o LEFT JOIN evaluated e USING (trade_id) LEFT JOIN status s USING (trade_id)
GROUP BY o.league_id, o.season
"""

MANAGER_TRADE_LEDGER = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
, counted AS (
  SELECT e.*, o.from_team, o.to_team FROM evaluated e JOIN status s USING (trade_id)
  JOIN offers o USING (trade_id) WHERE e.well_formed AND s.status = 'accepted'),
flows AS (
  SELECT trade_id, league_id, season, from_team AS team, total_b AS s_in, total_a AS s_out FROM counted
  UNION ALL
  SELECT trade_id, league_id, season, to_team, total_a, total_b FROM counted)
SELECT league_id, season, team, count(DISTINCT trade_id) AS accepted_trades, sum(s_in) AS score_in,
       sum(s_out) AS score_out, sum(s_in) - sum(s_out) AS net
FROM flows WHERE team IS NOT NULL GROUP BY league_id, season, team
"""

PLAYER_TRADE_DEMAND = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
, demand AS (
  SELECT league_id, season, name, count(DISTINCT trade_id) AS n_offers,
         count(DISTINCT trade_id) FILTER (WHERE s.status = 'accepted') AS n_accepted
  FROM names LEFT JOIN status s USING (trade_id) GROUP BY league_id, season, name)
SELECT c.league_id, c.season, c.name, max(c.score) AS best_score,
       coalesce(max(d.n_offers), 0) AS n_offers, coalesce(max(d.n_accepted), 0) AS n_accepted
FROM classic c LEFT JOIN demand d USING (league_id, season, name)
WHERE c.name IS NOT NULL GROUP BY c.league_id, c.season, c.name
"""

QUARANTINE_MALFORMED_TRADES = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
, ids AS (SELECT trade_id FROM trade_offers UNION SELECT trade_id FROM trade_legs),
per AS (
  SELECT i.trade_id,
    (SELECT count(*) FROM trade_legs l WHERE l.trade_id = i.trade_id) AS n_leg_rows,
    EXISTS (SELECT 1 FROM offers o WHERE o.trade_id = i.trade_id) AS has_offer,
    EXISTS (SELECT 1 FROM legs l WHERE l.trade_id = i.trade_id AND l.side = 'A'
            AND l.name IS NOT NULL AND l.name <> '') AS has_a,
    EXISTS (SELECT 1 FROM legs l WHERE l.trade_id = i.trade_id AND l.side = 'B'
            AND l.name IS NOT NULL AND l.name <> '') AS has_b,
    EXISTS (SELECT 1 FROM legs l WHERE l.trade_id = i.trade_id AND l.side NOT IN ('A', 'B'))
      AS bad_side,
    EXISTS (SELECT 1 FROM legs l WHERE l.trade_id = i.trade_id AND l.name IS NOT NULL
            AND l.name <> '') AS has_legs,
    i.trade_id IN (SELECT trade_id FROM slot_counts WHERE n_slots > 7) AS over_7,
    i.trade_id IN (SELECT trade_id FROM unknown) AS unknown_name
  FROM ids i),
reasons AS (
  SELECT trade_id, n_leg_rows, list_sort(list_filter([
      CASE WHEN NOT has_offer THEN 'no_offer' END,
      CASE WHEN has_offer AND NOT has_legs THEN 'no_legs' END,
      CASE WHEN has_a <> has_b THEN 'one_sided' END,
      CASE WHEN bad_side THEN 'bad_side' END,
      CASE WHEN over_7 THEN 'side_over_7' END,
      CASE WHEN unknown_name THEN 'unknown_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM per)
SELECT trade_id, reasons, n_leg_rows FROM reasons WHERE len(reasons) > 0
"""

TRADE_DETAIL = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
SELECT n.trade_id, n.side, c.quote_row_ord, c.stat_row_ord, n.league_id, n.season, n.name, c.role,
       round_even(c.score * 100e0, 0) / 100e0 AS score, c.market_value, c.fantasy_avg
FROM names n JOIN classic c ON c.league_id = n.league_id AND c.season = n.season AND c.name = n.name
WHERE n.trade_id IN (SELECT trade_id FROM evaluated)
"""

PLAYER_SCORE_HISTORY = _with(SCORING_CTES) + """
, best AS (SELECT league_id, season, name, max(score) AS best_score FROM classic
           WHERE name IS NOT NULL AND score IS NOT NULL GROUP BY league_id, season, name)
SELECT league_id, season, name, best_score,
       lag(season) OVER w AS prev_season, lag(best_score) OVER w AS prev_score,
       best_score - lag(best_score) OVER w AS delta
FROM best WINDOW w AS (PARTITION BY league_id, name ORDER BY season)
"""

CROSS_LEAGUE_PLAYER_CONSENSUS = _with(SCORING_CTES) + """
SELECT season, name, count(DISTINCT league_id) AS n_leagues, count(*) AS n_rows,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       max(score) - min(score) AS spread
FROM percentile WHERE name IS NOT NULL AND score IS NOT NULL GROUP BY season, name
"""

SCORE_VS_METRICS = _with(SCORING_CTES) + """
SELECT league_id, season, quote_row_ord, stat_row_ord, 'market_value' AS metric, name, role, score,
       market_value AS metric_value FROM classic
UNION ALL
SELECT league_id, season, quote_row_ord, stat_row_ord, 'fantasy_avg', name, role, score, fantasy_avg
FROM classic
"""

PLAYER_DIRECTORY = _with(SCORING_CTES) + """
SELECT league_id, season,
       row_number() OVER (PARTITION BY league_id, season ORDER BY name NULLS LAST) AS position, name
FROM classic
"""

SCORE_DISTRIBUTION = _with(SCORING_CTES) + """
, sd AS (
  SELECT league_id, season, role, score,
         row_number() OVER (PARTITION BY league_id, season, role ORDER BY score) AS j,
         count(*) OVER (PARTITION BY league_id, season, role) AS n
  FROM classic WHERE role IS NOT NULL AND score IS NOT NULL),
h AS (
  SELECT DISTINCT league_id, season, role, n,
         least(greatest(n * 0.25e0 + 0.5e0, 1e0), n) AS h1,
         least(greatest(n * 0.5e0 + 0.5e0, 1e0), n) AS h2,
         least(greatest(n * 0.75e0 + 0.5e0, 1e0), n) AS h3
  FROM sd),
quart AS (
  SELECT h.league_id, h.season, h.role, h.n,
    max(score) FILTER (WHERE j = floor(h1)) + (h1 - floor(h1))
      * (max(score) FILTER (WHERE j = least(floor(h1) + 1, h.n)) - max(score) FILTER (WHERE j = floor(h1))) AS q1,
    max(score) FILTER (WHERE j = floor(h2)) + (h2 - floor(h2))
      * (max(score) FILTER (WHERE j = least(floor(h2) + 1, h.n)) - max(score) FILTER (WHERE j = floor(h2))) AS median,
    max(score) FILTER (WHERE j = floor(h3)) + (h3 - floor(h3))
      * (max(score) FILTER (WHERE j = least(floor(h3) + 1, h.n)) - max(score) FILTER (WHERE j = floor(h3))) AS q3
  FROM h JOIN sd USING (league_id, season, role)
  GROUP BY h.league_id, h.season, h.role, h.n, h1, h2, h3)
SELECT quart.league_id, quart.season, quart.role, quart.n, q1, median, q3,
       min(score) FILTER (WHERE score >= q1 - 1.5e0 * (q3 - q1)) AS lower_whisker,
       max(score) FILTER (WHERE score <= q3 + 1.5e0 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE score < q1 - 1.5e0 * (q3 - q1) OR score > q3 + 1.5e0 * (q3 - q1))
         AS n_outliers
FROM quart JOIN sd USING (league_id, season, role)
GROUP BY quart.league_id, quart.season, quart.role, quart.n, q1, median, q3
"""

ALL.update({
    "sheet_quality_report": SHEET_QUALITY_REPORT,
    "sheet_revision_diff": SHEET_REVISION_DIFF,
    "team_trade_activity": TEAM_TRADE_ACTIVITY,
    "accepted_unfair_trades": ACCEPTED_UNFAIR_TRADES,
    "league_trade_fairness": LEAGUE_TRADE_FAIRNESS,
    "manager_trade_ledger": MANAGER_TRADE_LEDGER,
    "player_trade_demand": PLAYER_TRADE_DEMAND,
    "quarantine_malformed_trades": QUARANTINE_MALFORMED_TRADES,
    "trade_detail": TRADE_DETAIL,
    "player_score_history": PLAYER_SCORE_HISTORY,
    "cross_league_player_consensus": CROSS_LEAGUE_PLAYER_CONSENSUS,
    "score_vs_metrics": SCORE_VS_METRICS,
    "score_distribution": SCORE_DISTRIBUTION,
})


SETTINGS_CTES = """
current_settings AS (
  SELECT league_id, season, arg_max(league_settings, (updated_at, setting_id)) AS c
  FROM league_settings GROUP BY league_id, season),
with_settings AS (
  SELECT n.*, coalesce(c.mode, 'classic') AS mode,
         coalesce(c.w_value, 0.30e0) AS wv, coalesce(c.w_avg, 0.25e0) AS wa,
         coalesce(c.w_quote, 0.20e0) AS wq, coalesce(c.w_apps, 0.15e0) AS wp,
         coalesce(c.w_bonus, 0.10e0) AS wb,
         coalesce(c.scale_por, 600) AS sp, coalesce(c.scale_dif, 700) AS sd_,
         coalesce(c.scale_cen, 800) AS sc, coalesce(c.scale_att, 900) AS sa,
         coalesce(c.max_gap_pct, 10e0) AS threshold_pct
  FROM normed n LEFT JOIN current_settings USING (league_id, season)),
settings_base AS (
  SELECT *, wv * pct_value + wa * pct_avg + wq * pct_quote + wp * pct_apps + wb * bonus_norm
            AS base_score
  FROM with_settings),
settings_x AS (
  SELECT *, CASE WHEN role IS NOT NULL AND mode = 'percentile' THEN base_score * continuity END AS x
  FROM settings_base),
settings_scored AS (
  SELECT * EXCLUDE (x, r, role_rows),
    CASE WHEN mode = 'percentile' THEN
           CASE WHEN role IS NULL THEN 0e0 WHEN role_rows = 1 THEN 625e0
                WHEN x IS NOT NULL THEN 250e0 + r * 750e0 END
         ELSE CASE WHEN role IS NULL THEN 0e0
                   ELSE base_score * CAST(CASE role WHEN 'Por' THEN sp WHEN 'Dif' THEN sd_
                                                    WHEN 'Cen' THEN sc WHEN 'Att' THEN sa
                                                    ELSE 750 END AS DOUBLE) * continuity END
    END AS score
  FROM (SELECT *,
          count(*) OVER (PARTITION BY league_id, season, role) AS role_rows,
          (rank() OVER (PARTITION BY league_id, season, role ORDER BY x NULLS LAST) - 1
           + (count(*) OVER (PARTITION BY league_id, season, role, x) + 1) / 2e0)
          / count(x) OVER (PARTITION BY league_id, season, role) AS r
        FROM settings_x))
"""

SCORE_PLAYERS_LEAGUE_SETTINGS = _with(SCORING_CTES, SETTINGS_CTES) + """
SELECT league_id, season, quote_row_ord, stat_row_ord, name, role, team, mode, market_value,
       fantasy_avg, quote, appearances, continuity, base_score, score
FROM settings_scored
"""

SETTINGS_TRADE_CTES = (TRADE_CTES.replace("JOIN classic c", "JOIN settings_scored c")
                       .replace("FROM classic c", "FROM settings_scored c"))

EVALUATE_TRADES_LEAGUE_SETTINGS = _with(SCORING_CTES, SETTINGS_CTES, OFFER_CTES,
                                        SETTINGS_TRADE_CTES) + """
, cfg AS (SELECT DISTINCT league_id, season, mode, threshold_pct FROM with_settings)
SELECT j.trade_id, j.league_id, j.season, coalesce(cfg.mode, 'classic') AS mode,
       coalesce(cfg.threshold_pct, 10e0) AS threshold_pct, j.total_a, j.total_b, j.gap_pct,
       j.well_formed,
       CASE WHEN j.well_formed THEN j.gap_pct <= coalesce(cfg.threshold_pct, 10e0) END AS valid
FROM judged j LEFT JOIN cfg USING (league_id, season)
"""

TRADE_GAP_THRESHOLD_SWEEP = _with(SCORING_CTES, OFFER_CTES, TRADE_CTES) + """
, ok AS (SELECT * FROM evaluated WHERE well_formed),
grid AS (SELECT DISTINCT league_id, season, i * 0.5e0 AS threshold_pct
         FROM ok, range(0, 201) t(i))
SELECT g.league_id, g.season, g.threshold_pct, count(*) AS n_trades,
       count(*) FILTER (WHERE ok.gap_pct <= g.threshold_pct) AS n_valid,
       count(*) FILTER (WHERE ok.gap_pct <= g.threshold_pct) / count(*) AS share_valid
FROM grid g JOIN ok USING (league_id, season)
GROUP BY g.league_id, g.season, g.threshold_pct
"""

ALL.update({
    "player_directory": PLAYER_DIRECTORY,
    "score_players_league_settings": SCORE_PLAYERS_LEAGUE_SETTINGS,
    "evaluate_trades_league_settings": EVALUATE_TRADES_LEAGUE_SETTINGS,
    "trade_gap_threshold_sweep": TRADE_GAP_THRESHOLD_SWEEP,
})

PLAYER_VALUE_TREND = """
WITH uploads AS (
  SELECT league_id, season, upload_id,
         row_number() OVER (PARTITION BY league_id, season ORDER BY max(loaded_at), upload_id) AS i,
         row_number() OVER (PARTITION BY league_id, season ORDER BY max(loaded_at) DESC, upload_id DESC) AS j
  FROM quote_sheets GROUP BY league_id, season, upload_id),
rows AS (
  SELECT q.league_id, q.season, q.name, u.i = 1 AS is_first,
         CASE WHEN lower(CAST(q.market_value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE q.market_value END AS value
  FROM quote_sheets q JOIN uploads u USING (upload_id)
  WHERE q.name IS NOT NULL AND (u.i = 1) <> (u.j = 1)
  QUALIFY row_number() OVER (PARTITION BY upload_id, q.name ORDER BY q.row_ord) = 1),
ends AS (
  SELECT league_id, season, name, max(value) FILTER (WHERE is_first) AS first_value,
         max(value) FILTER (WHERE NOT is_first) AS last_value
  FROM rows GROUP BY league_id, season, name)
SELECT *, last_value - first_value AS change FROM ends
"""

BEST_FAIR_SWAPS = _with(SCORING_CTES, """
players AS MATERIALIZED (
  SELECT league_id, season, name, sum(score) AS total, avg(market_value) AS price
  FROM classic WHERE name <> '' GROUP BY league_id, season, name
  HAVING sum(score) > 0 AND avg(market_value) > 0)
""") + """
SELECT a.league_id, a.season, a.name, a.total, a.price, b.name AS swap_name, b.total AS swap_total,
       b.price AS swap_price, abs(a.total - b.total) / ((a.total + b.total) / 2e0) * 100e0 AS gap_pct
FROM players a LEFT JOIN players b
  ON a.league_id = b.league_id AND a.season = b.season AND a.name <> b.name
     AND abs(a.total - b.total) / ((a.total + b.total) / 2e0) * 100e0 <= 10e0
QUALIFY row_number() OVER (PARTITION BY a.league_id, a.season, a.name
                           ORDER BY b.total / b.price DESC NULLS LAST, b.name) = 1
"""

WEIGHT_SENSITIVITY = _with(SCORING_CTES, """
tried AS (
  SELECT c.league_id, c.season, c.quote_row_ord, c.stat_row_ord, c.name, w.weight, p.weight_pct,
    CASE WHEN role IS NULL THEN 0e0 ELSE (
      CASE WHEN weight = 'value' THEN weight_pct / 100e0 ELSE 0.30e0 END * pct_value
      + CASE WHEN weight = 'avg' THEN weight_pct / 100e0 ELSE 0.25e0 END * pct_avg
      + CASE WHEN weight = 'quote' THEN weight_pct / 100e0 ELSE 0.20e0 END * pct_quote
      + CASE WHEN weight = 'apps' THEN weight_pct / 100e0 ELSE 0.15e0 END * pct_apps
      + CASE WHEN weight = 'bonus' THEN weight_pct / 100e0 ELSE 0.10e0 END * bonus_norm)
      * (CASE role WHEN 'Por' THEN 600e0 WHEN 'Dif' THEN 700e0 WHEN 'Cen' THEN 800e0
                   WHEN 'Att' THEN 900e0 ELSE 750e0 END) * continuity END AS moved,
    row_number() OVER (PARTITION BY c.league_id, c.season, weight, weight_pct
                       ORDER BY c.score DESC NULLS LAST, c.quote_row_ord, c.stat_row_ord) <= 100 AS kept
  FROM classic c, (SELECT unnest(['value', 'avg', 'quote', 'apps', 'bonus']) AS weight) w,
       (SELECT CAST(i * 5 AS INTEGER) AS weight_pct FROM range(0, 21) t(i)) p),
boards AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, weight, weight_pct
                               ORDER BY moved DESC NULLS LAST, quote_row_ord, stat_row_ord) AS place
  FROM tried)
""") + """
SELECT league_id, season, weight, weight_pct, count(*) AS n_top, count(*) FILTER (WHERE kept) AS n_kept,
       max(name) FILTER (WHERE place = 1) AS best_name
FROM boards WHERE place <= 100 GROUP BY league_id, season, weight, weight_pct
"""

ALL.update({
    "player_value_trend": PLAYER_VALUE_TREND,
    "best_fair_swaps": BEST_FAIR_SWAPS,
    "weight_sensitivity": WEIGHT_SENSITIVITY,
})

FIND_MISFILED_SHEETS = """
WITH rows AS (
  SELECT 'quotes' AS kind, upload_id, league_id, season, name FROM quote_sheets
  UNION ALL SELECT 'stats', upload_id, league_id, season, name FROM stat_sheets),
names AS (SELECT DISTINCT kind, upload_id, league_id, season, name FROM rows WHERE name IS NOT NULL),
leagues AS (SELECT DISTINCT kind, season, league_id FROM rows),
shares AS (
  SELECT u.kind, u.upload_id, u.name, l.season AS in_season,
         avg(CASE WHEN EXISTS (SELECT 1 FROM names o WHERE o.kind = u.kind AND o.season = l.season
                                 AND o.league_id = l.league_id AND o.name = u.name) THEN 1.0 ELSE 0.0 END) AS share
  FROM names u JOIN leagues l ON l.kind = u.kind AND l.league_id <> u.league_id
  GROUP BY ALL),
matches AS (
  SELECT kind, upload_id, in_season, avg(share) AS match FROM shares GROUP BY ALL),
uploads AS (
  SELECT kind, upload_id, min(league_id) AS league_id, min(season) AS season, count(DISTINCT name) AS n_names
  FROM names GROUP BY kind, upload_id),
best AS (SELECT kind, upload_id, max(match) AS best_match FROM matches GROUP BY ALL),
picked AS (
  SELECT m.kind, m.upload_id, m.in_season, b.best_match,
         row_number() OVER (PARTITION BY m.kind, m.upload_id
                            ORDER BY m.in_season = u.season DESC, m.in_season DESC) AS i
  FROM matches m JOIN best b USING (kind, upload_id) JOIN uploads u USING (kind, upload_id)
  WHERE m.match >= b.best_match - 1e-9)
SELECT u.kind, u.upload_id, u.league_id, u.season, u.n_names, o.match AS own_match,
       p.in_season AS best_season, p.best_match,
       CASE WHEN o.match IS NOT NULL THEN p.in_season <> u.season END AS misfiled
FROM uploads u
LEFT JOIN matches o ON o.kind = u.kind AND o.upload_id = u.upload_id AND o.in_season = u.season
LEFT JOIN picked p ON p.kind = u.kind AND p.upload_id = u.upload_id AND p.i = 1
"""

ALL.update({"find_misfiled_sheets": FIND_MISFILED_SHEETS})
