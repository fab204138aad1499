"""Entry points: one function per published table, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs that
publish files write them under ``workspace.output_root(spark)``.  What they return is read from
the published files, or, where these are one small file per league or contest, from the saved
table that the files were written from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep import schemas, workspace
from scorekeep.plans import analytics, audits, fantasy, leads, matches, model, pages, predictions, ratings, repairs, sheets
from scorekeep.rules import DEFAULT_RULES
from scorekeep.sources import files, imports, payloads
from scorekeep.sources.tables import Tables
from scorekeep.streaming import jobs as streaming_jobs


class _League:
    """Shared intermediate plans of one run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, rules=DEFAULT_RULES):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.rules = rules

    def current(self) -> DataFrame:
        return matches.current_matches(self.tables.match_log())

    def classified(self) -> DataFrame:
        return matches.classified_matches(self.current(), self.rules)

    def player_matches(self, classified: DataFrame | None = None) -> DataFrame:
        c = classified if classified is not None else self.classified()
        return matches.mirror_sides(matches.scored_matches(c)).select(
            *matches.PLAYER_MATCH_COLUMNS
        )

    def points(self, classified: DataFrame | None = None) -> DataFrame:
        return fantasy.player_event_points(self.player_matches(classified), self.rules)

    def slots(self) -> DataFrame:
        return fantasy.roster_slots(self.tables.roster_lines())

    def season_points(self, points: DataFrame) -> DataFrame:
        return fantasy.season_points(points, self.tables.season_events())


# ---------------------------------------------------------------------------------------
# Matches


def current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetch of every match, published as a Parquet table partitioned by event."""
    lg = _League(spark, data_dir)
    path = workspace.output_path(spark, "current_matches", data_dir)
    files.write_table(lg.current(), path, "event_id")
    return files.read_table(spark, path, schemas.CURRENT_MATCHES).select(
        *matches.CURRENT_COLUMNS
    )


def stage_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.stage_rounds(Tables(spark, data_dir).match_log())


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-stage matches that cannot be scored, published as a table."""
    lg = _League(spark, data_dir)
    path = workspace.output_path(spark, "match_quarantine", data_dir)
    files.write_table(matches.match_quarantine(lg.classified()), path)
    return files.read_table(spark, path)


def stage_round_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.stage_round_audit(_League(spark, data_dir).classified())


def player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player match rows published by event, with invalid matches set aside in the
    quarantine table first.

    Matches are saved by event before each of them becomes two rows, so half as many rows move."""
    lg = _League(spark, data_dir)
    by_event = workspace.output_path(spark, "classified_matches", data_dir)
    unused = ("played_at", "fetched_at", "id_a", "id_b", "scoring", "super")
    files.write_table(lg.classified().drop(*unused), by_event, "event_id")
    classified = files.read_table(spark, by_event)
    files.write_table(
        matches.match_quarantine(classified),
        workspace.output_path(spark, "match_quarantine", data_dir),
    )
    path = workspace.output_path(spark, "player_matches", data_dir)
    sides = matches.mirror_sides(matches.scored_matches(classified), keep=(files.KEY_GROUP,))
    files.write_grouped(sides, path, "event_id")
    return files.read_table(spark, path, schemas.PLAYER_MATCHES).select(
        *matches.PLAYER_MATCH_COLUMNS
    )


def export_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player match rows as CSV with a header, one folder per event, read back."""
    lg = _League(spark, data_dir)
    path = workspace.output_path(spark, "export_player_matches", data_dir)
    files.write_csv(lg.player_matches(), path, partition_by=["event_id"])
    return files.read_csv(spark, path, schemas.PLAYER_MATCHES).select(
        *matches.PLAYER_MATCH_COLUMNS
    )


def recent_matches_topk(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    return matches.recent_matches_topk(_League(spark, data_dir).current(), k)


def event_update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stage per event; the status line is written as text per event folder."""
    status = matches.event_update_status(_League(spark, data_dir).current())
    stamped = status.withColumn("updated_at", F.lit(_now(spark)).cast("timestamp"))
    path = workspace.output_path(spark, "event_update_status", data_dir)
    files.write_table(stamped, path)
    published = files.read_table(spark, path)
    files.write_text(
        matches.status_line(published),
        workspace.output_path(spark, "event_update_status_text", data_dir),
        ["event_id"],
        small_keys=True,
    )
    return published.select("event_id", "latest_round", "latest_played_at", "updated_at")


def _now(spark: SparkSession):
    return spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]


# ---------------------------------------------------------------------------------------
# Fantasy


def player_event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _League(spark, data_dir).points()


def roster_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _League(spark, data_dir).slots()


def roster_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fantasy.roster_anomalies(Tables(spark, data_dir).roster_lines())


def _standings(lg: _League, classified: DataFrame | None = None) -> DataFrame:
    return fantasy.league_standings(lg.slots(), lg.season_points(lg.points(classified)))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: match log and roster files to published league standings.

    Invalid scoring matches are written to the quarantine table and skipped; standings are
    written as CSV, one folder per league, ordered by points.  Reruns overwrite both.
    """
    lg = _League(spark, data_dir)
    classified = lg.classified().persist()
    try:
        files.write_table(
            matches.match_quarantine(classified),
            workspace.output_path(spark, "match_quarantine", data_dir),
        )
        standings = workspace.saved(_standings(lg, classified), "standings")
        files.write_csv(
            standings,
            workspace.output_path(spark, "league_standings", data_dir),
            partition_by=["league_id"],
            order_by=[F.col("points").desc(), F.col("team")],
            small_keys=True,
        )
    finally:
        classified.unpersist()
    return standings


def import_matches(spark: SparkSession, source: str, folder: str) -> None:
    """Import saved match responses, one a line, and write each event's status line from them."""
    responses = payloads.read_responses(spark, source, per_line=True)
    imports.write_raw_tables(folder, match_log=payloads.matches_of(responses))
    status = payloads.latest_stages(responses).withColumn("updated_at", F.lit(_now(spark)).cast("timestamp"))
    path = workspace.output_path(spark, "event_update_status_text", source)
    files.write_text(matches.status_line(status), path, ["event_id"], small_keys=True)


def standings_from_files(spark: SparkSession, source: str, season_events: DataFrame) -> DataFrame:
    """Published league standings from match responses (``source/matches``) and roster files
    (``source/rosters``)."""
    folder = workspace.output_path(spark, "imported", source)
    import_matches(spark, f"{source}/matches", folder)
    rosters = payloads.read_roster_files(spark, f"{source}/rosters")
    imports.write_raw_tables(folder, roster_lines=rosters, season_events=season_events)
    return league_standings(spark, folder)


def leaderboard_from_files(spark: SparkSession, source: str, contests: DataFrame) -> DataFrame:
    """Published leaderboards from match responses (``source/matches``) and exports of whole sheet tabs
    (``source/sheets``, one a line).  Contests whose column range can't be read are set aside."""
    folder = workspace.output_path(spark, "imported", source)
    import_matches(spark, f"{source}/matches", folder)
    tabs = payloads.read_sheet_values(spark, f"{source}/sheets", per_line=True)
    files.write_table(sheets.unreadable_ranges(contests), workspace.output_path(spark, "contest_quarantine", source))
    imports.write_raw_tables(folder, sheet_rows=sheets.cut_to_range(tabs, contests), contests=contests)
    return contest_leaderboards(spark, folder)


def standings_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    versions = matches.match_versions(lg.tables.match_log())
    return fantasy.standings_corrections(versions, lg.slots(), lg.tables.season_events(), lg.rules)


def league_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    return leads.league_leads(lg.tables.match_log(), lg.slots(), lg.tables.season_events(), lg.rules)


def draft_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play times and points both start from one saved set of current matches."""
    lg = _League(spark, data_dir)
    current = workspace.saved(lg.current(), "current-matches")
    points = lg.points(matches.classified_matches(current, lg.rules))
    return fantasy.draft_guide(current, points, lg.tables.season_events())


def name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    players = workspace.saved(c.player_matches().select("event_id", "player").distinct(), "event-players")
    return repairs.name_repairs(c.slots(), c.picks(), players, c.tables.season_events(), c.tables.contests())


def league_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season player tables, published as CSV per league in position order."""
    lg = _League(spark, data_dir)
    season = workspace.saved(lg.season_points(lg.points()), "season-points")
    slots = lg.slots()
    results = fantasy.league_results(slots, season)
    path = workspace.output_path(spark, "league_results", data_dir)
    files.write_csv(
        results, path, partition_by=["league_id"], order_by=["position"], whole_keys=True
    )
    return files.read_csv(spark, path, schemas.RESULTS).select(*schemas.RESULTS.fieldNames())


def league_event_results(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    points = workspace.saved(lg.points(), "event-points")
    return fantasy.league_event_results(lg.slots(), points, lg.tables.season_events())


def league_event_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    return fantasy.league_event_team_points(lg.slots(), lg.points(), lg.tables.season_events())


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables after each event.  Points and the order of events both start from one
    stored set of current matches, so the match log is read once."""
    lg = _League(spark, data_dir)
    path = workspace.output_path(spark, "standings_history_matches", data_dir)
    files.write_table(lg.current(), path)
    current = files.read_table(spark, path, schemas.CURRENT_MATCHES)
    classified = matches.classified_matches(current, lg.rules)
    slots = lg.slots()
    season_events = lg.tables.season_events()
    team_points = fantasy.league_event_team_points(slots, lg.points(classified), season_events)
    order = fantasy.event_order(current, season_events)
    return fantasy.standings_history(slots, team_points, order)


def standings_with_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    return fantasy.standings_with_logos(_standings(lg), lg.tables.team_logos())


def league_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports of every league, then return their pages as the last complete publication has them."""
    publish_pages(spark, data_dir)
    return pages.read_pages(spark, workspace.published_path(spark, "league_pages", data_dir))


def publish_pages(spark: SparkSession, data_dir: str) -> None:
    """Write standings, results and status of every league; they are in force once all are written."""
    lg = _League(spark, data_dir)
    current = workspace.saved(lg.current(), "current-matches")
    season = workspace.saved(lg.season_points(lg.points(matches.classified_matches(current, lg.rules))), "season-points")
    slots = lg.slots()
    standings = fantasy.standings_with_logos(fantasy.league_standings(slots, season), lg.tables.team_logos())
    status = pages.league_status(current, slots, lg.tables.season_events()).withColumn("updated_at", F.lit(_now(spark)).cast("timestamp"))
    path = workspace.output_path(spark, "league_pages", data_dir)
    pages.write_pages(path, standings, fantasy.league_results(slots, season), status)
    workspace.declare_complete(spark, "league_pages", data_dir, path)


def idle_roster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    return fantasy.idle_roster_players(lg.slots(), lg.points(), lg.tables.season_events())


def shared_tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with and without the shared tags both start from one saved set of scored matches."""
    lg = _League(spark, data_dir)
    scored = workspace.saved(matches.scored_matches(lg.classified()), "scored-matches")
    return fantasy.shared_tag_points(scored, lg.slots(), lg.tables.season_events(), lg.rules)


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _League(spark, data_dir)
    return fantasy.player_ownership(lg.slots(), lg.season_points(lg.points()))


# ---------------------------------------------------------------------------------------
# Sheets and pick'em contests

def sheet_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.sheet_predictors(Tables(spark, data_dir).sheet_rows())


def sheet_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks of every contest tab; unreadable rows and cells are first written to the
    sheet quarantine table."""
    parsed = sheets.parse_tabs(Tables(spark, data_dir).sheet_rows()).persist()
    try:
        files.write_table(
            sheets.quarantine_from_parsed(parsed), workspace.output_path(spark, "sheet_quarantine", data_dir)
        )
        path = workspace.output_path(spark, "sheet_picks", data_dir)
        files.write_table(sheets.picks_from_parsed(parsed), path)
    finally:
        parsed.unpersist()
    return files.read_table(spark, path)


def sheet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.sheet_quarantine(Tables(spark, data_dir).sheet_rows())


def sheet_range_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sheets.sheet_range_overflow(t.sheet_rows(), t.contests())


def contest_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parsed = sheets.parse_tabs(t.sheet_rows())
    return sheets.contest_participation(parsed, sheets.picks_from_parsed(parsed), t.contests())


def group_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.group_survivors(_League(spark, data_dir).player_matches())


def playoff_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.playoff_results(_League(spark, data_dir).player_matches())


class _Contests(_League):
    def picks(self) -> DataFrame:
        return sheets.sheet_picks(self.tables.sheet_rows())

    def group_scores(self, picks: DataFrame, pm: DataFrame) -> DataFrame:
        return predictions.group_round_scores(
            picks, self.tables.contests(), predictions.group_survivors(pm, self.rules), self.rules
        )

    def scored_playoff(self, picks: DataFrame, pm: DataFrame) -> DataFrame:
        return predictions.scored_playoff_picks(
            picks, self.tables.contests(), predictions.playoff_results(pm, self.rules), self.rules
        )

    def rounds(self) -> DataFrame:
        return predictions.contest_round_scores(
            self.picks(), self.tables.contests(), self.player_matches(), self.rules
        )


def group_round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    return c.group_scores(c.picks(), c.player_matches())


def playoff_round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    return predictions.playoff_round_scores(c.scored_playoff(c.picks(), c.player_matches()))


def score_pick_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    return predictions.score_pick_accuracy(c.scored_playoff(c.picks(), c.player_matches()))


def contest_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboards of every contest, published as CSV per contest by score descending."""
    board = workspace.saved(predictions.contest_leaderboards(_Contests(spark, data_dir).rounds()), "leaderboards")
    files.write_csv(
        board,
        workspace.output_path(spark, "contest_leaderboards", data_dir),
        partition_by=["contest_id"],
        order_by=[F.col("score").desc(), "predictor"],
        small_keys=True,
    )
    return board.select(*schemas.LEADERBOARD.fieldNames())


def predictor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    return predictions.predictor_history(predictions.contest_leaderboards(c.rounds()), c.tables.contests())


def predictor_round_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.predictor_round_table(_Contests(spark, data_dir).rounds())


def pick_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Tables(spark, data_dir).sheet_rows()
    return predictions.pick_consensus(sheets.sheet_picks(rows), sheets.sheet_predictors(rows))


def crowd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The picks are saved once; the crowd's choice and everyone's scores start from them."""
    c = _Contests(spark, data_dir)
    picks = workspace.saved(c.picks(), "picks")
    predictors = sheets.sheet_predictors(c.tables.sheet_rows())
    return predictions.crowd_scores(picks, predictors, c.tables.contests(), c.player_matches(), c.rules)


def scored_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Contests(spark, data_dir)
    parsed = sheets.parse_tabs(c.tables.sheet_rows())
    return predictions.scored_sheets(parsed, c.tables.contests(), c.player_matches(), c.rules)


# ---------------------------------------------------------------------------------------
# Event and player reports


def _scored(lg: _League) -> DataFrame:
    return matches.scored_matches(lg.classified())


def event_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_round_summary(_scored(_League(spark, data_dir)))


def event_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_champions(_scored(_League(spark, data_dir)))


def _points_extra(lg: _League) -> DataFrame:
    return fantasy.player_event_points(lg.player_matches(), lg.rules, extra=True)


def event_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_placements(_points_extra(_League(spark, data_dir)))


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.player_career_stats(_points_extra(_League(spark, data_dir)))


def event_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_players_approx(_League(spark, data_dir).player_matches())


def event_points_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_points_quantiles_approx(_League(spark, data_dir).points())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.head_to_head(_scored(_League(spark, data_dir)))


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.player_win_streaks(_scored(_League(spark, data_dir)))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.player_rolling_form(_scored(_League(spark, data_dir)))


def player_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.player_elo_ratings(spark, _scored(_League(spark, data_dir)))


def series_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.series_winner_model(_scored(_League(spark, data_dir)))


# ---------------------------------------------------------------------------------------
# Audits


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.score_corrections(Tables(spark, data_dir).match_log())


def late_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_fetch_report(Tables(spark, data_dir).match_log())


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.tag_variants(Tables(spark, data_dir).match_log())


# ---------------------------------------------------------------------------------------
# Streams over the fetch files of a folder


def match_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.match_upsert_stream(spark, data_dir)


def live_league_standings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.live_league_standings_stream(spark, data_dir)


def daily_match_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.daily_match_counts_stream(spark, data_dir)
