"""Fantasy league: player points per event, roster files, team standings and results.

A league rosters players into teams for one season; a season is a set of events.  A
player's fantasy points in an event are the value of the deepest round reached, plus a
bonus for winning more than half of that round's series, plus games won minus games lost.
Roster players match match players by exact text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.operators.ranking import average_tie_rank, place_in_order
from scorekeep.plans.matches import classified_matches, mirror_sides, scored_matches
from scorekeep.rules import DEFAULT_RULES, Rules

NO_TEAM = "no team"
BLOCK_ROWS = 2_000
MEASURES = ["round_points", "won_games", "lost_games", "points"]


def _at_deepest(prefix: str, rules: Rules) -> F.Column:
    return F.coalesce(*[F.when(F.col("deepest") == v, F.col(f"{prefix}{v}")) for v in rules.round_point_levels])


def _advanced(rules: Rules) -> F.Column:
    return F.lit(2) * _at_deepest("_w", rules) > _at_deepest("_n", rules)


def deepest_round_points(rules: Rules) -> F.Column:
    """Value of the round ``deepest`` with the bonus for winning more than half of its series, which
    the columns ``_n<value>`` and ``_w<value>`` count for each round value."""
    return F.col("deepest") + F.when(_advanced(rules), F.lit(rules.advance_bonus)).otherwise(F.lit(0))


def player_event_points(
    player_matches: DataFrame, rules: Rules = DEFAULT_RULES, extra: bool = False, apart: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (event_id, player) with the fantasy measures.

    The deepest round and its win rate come out of a single aggregation: every possible
    round value (a short list fixed by the rules) gets its own conditional series and win
    counters, and the deepest one is picked afterwards.  One shuffle, with map-side
    partial aggregation, instead of two stacked group-bys.  ``extra`` keeps the deepest
    round's name and counters for placement and career reports.  Rows that differ in a column
    of ``apart`` are scored apart from each other.
    """
    rp = F.col("round_points")
    aggs = [
        F.max(rp).alias("deepest"),
        F.sum("won").alias("won_games"),
        F.sum("lost").alias("lost_games"),
    ]
    for v in rules.round_point_levels:
        aggs.append(F.count(F.when(rp == v, F.lit(1))).alias(f"_n{v}"))
        aggs.append(F.sum(F.when(rp == v, F.col("winloss"))).alias(f"_w{v}"))
        if extra:
            aggs.append(F.count(F.when((rp == v) & (F.col("won") > F.col("lost")), 1)).alias(f"_s{v}"))
    if extra:
        aggs += [
            F.max_by("round", rp).alias("deepest_round"),
            F.count(F.lit(1)).alias("series"),
            F.sum("winloss").alias("series_winloss"),
        ]
    grouped = player_matches.groupBy("event_id", "player", *apart).agg(*aggs)
    out = grouped.select(
        "event_id",
        "player",
        *apart,
        deepest_round_points(rules).cast("long").alias("round_points"),
        F.col("won_games").cast("long").alias("won_games"),
        F.col("lost_games").cast("long").alias("lost_games"),
        *(
            [
                F.col("deepest_round"),
                _at_deepest("_n", rules).cast("long").alias("deepest_series"),
                _at_deepest("_s", rules).cast("long").alias("deepest_series_won"),
                _advanced(rules).alias("advanced"),
                F.col("series").cast("long").alias("series"),
                F.col("series_winloss").cast("long").alias("series_winloss"),
            ]
            if extra
            else []
        ),
    )
    return out.withColumn(
        "points", F.col("round_points") + F.col("won_games") - F.col("lost_games")
    ).select("event_id", "player", *MEASURES, *([c for c in out.columns if c not in ("event_id", "player") + tuple(MEASURES)]))


def shared_tag_points(
    scored: DataFrame, slots: DataFrame, season_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Players whose tag several ids used in one event, with what each id would have earned alone.

    ``shared_points`` is what the tag earned for all of them together, and ``leagues`` counts the
    leagues that have the tag on a roster in a season with the event. A missing id is one more id."""
    own_id = F.when(F.col("side") == "A", F.col("id_a")).otherwise(F.col("id_b"))
    sides = mirror_sides(scored, ("id_a", "id_b")).withColumn("player_id", own_id)
    key = ["event_id", "player"]
    ids = F.count_distinct("player_id") + F.max(F.col("player_id").isNull().cast("int"))
    shared = sides.groupBy(*key).agg(ids.alias("ids")).where("ids > 1").select(*key)
    rows = sides.join(shared, key)
    alone = player_event_points(rows, rules, extra=True, apart=("player_id",))
    together = player_event_points(rows, rules).select(*key, F.col("points").alias("shared_points"))
    rostered = slots.select("league_id", "season_id", "player").distinct()
    seasons = season_events.select("season_id", "event_id").distinct()
    leagues = (
        shared.join(seasons, "event_id")
        .join(rostered, ["season_id", "player"])
        .groupBy(*key)
        .agg(F.count_distinct("league_id").alias("leagues"))
    )
    return alone.join(together, key).join(leagues, key, "left").select(
        *key, "player_id", "series", "points", "shared_points", F.coalesce("leagues", F.lit(0)).cast("long").alias("leagues")
    )


# ---------------------------------------------------------------------------------------
# Roster files


def _roster_line_order(roster_lines: DataFrame) -> DataFrame:
    """Non-empty lines of each league's file in order, numbered from 1 and carrying the
    header line (the first one).  One exchange by league; files are small."""
    w = Window.partitionBy("league_id").orderBy("line_no")
    lines = roster_lines.filter(F.col("line") != "")
    # A repeated copy of a line (same league and line_no) is dropped, not read twice.
    lines = lines.withColumn("_prev", F.lag("line_no").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no"))
    )
    return (
        lines.withColumn("_n", F.row_number().over(w))
        .withColumn("_header", F.first("line").over(w))
        .withColumn("teams", F.split(F.col("_header"), ", "))
        .select(
            "league_id",
            "season_id",
            "line_no",
            (F.col("_n") - 1).cast("long").alias("slot"),
            "line",
            "teams",
        )
    )


def _slot_cells(roster_lines: DataFrame) -> DataFrame:
    """Every cell of every slot line, with its header team (null past the header)."""
    ordered = _roster_line_order(roster_lines).filter(F.col("slot") > 0)
    return ordered.select(
        "league_id",
        "season_id",
        "slot",
        "teams",
        F.posexplode(F.split(F.col("line"), ", ")).alias("pos", "player"),
    ).withColumn("team", F.get(F.col("teams"), F.col("pos")))


def roster_slots(roster_lines: DataFrame) -> DataFrame:
    """One row per filled roster cell: league, season, 1-based slot line, team and the
    player text exactly as written.  Cells past the header width are dropped."""
    return (
        _slot_cells(roster_lines)
        .filter((F.col("player") != "") & F.col("team").isNotNull())
        .select("league_id", "season_id", "slot", "team", "player")
    )


def roster_anomalies(roster_lines: DataFrame) -> DataFrame:
    """Per league: header width, slot lines, empty or missing cells, capitalised tags and
    players listed under two or more teams."""
    ordered = _roster_line_order(roster_lines)
    per_line = ordered.select(
        "league_id",
        F.size("teams").alias("width"),
        (F.col("slot") > 0).alias("is_slot"),
        F.when(
            F.col("slot") > 0,
            F.size(F.filter(F.slice(F.split("line", ", "), 1, F.size("teams")), lambda c: c == ""))
            + F.greatest(F.size("teams") - F.size(F.split("line", ", ")), F.lit(0)),
        ).alias("empty"),
    )
    shape = per_line.groupBy("league_id").agg(
        F.max(F.when(~F.col("is_slot"), F.col("width"))).cast("long").alias("teams"),
        F.count(F.when(F.col("is_slot"), 1)).alias("slots"),
        F.coalesce(F.sum("empty"), F.lit(0)).cast("long").alias("empty_cells"),
    )
    slots = roster_slots(roster_lines)
    capitalised = slots.groupBy("league_id").agg(
        F.count(F.when(F.col("player") != F.lower("player"), 1)).alias("capitalised")
    )
    multi = (
        slots.groupBy("league_id", "player")
        .agg(F.count_distinct("team").alias("n_teams"))
        .groupBy("league_id")
        .agg(F.count(F.when(F.col("n_teams") >= 2, 1)).alias("multi_team_players"))
    )
    leagues = roster_lines.select("league_id").distinct()
    out = (
        leagues.join(shape, "league_id", "left")
        .join(capitalised, "league_id", "left")
        .join(multi, "league_id", "left")
        .select(
            "league_id",
            F.coalesce("teams", F.lit(0)).cast("long").alias("teams"),
            F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
            F.coalesce("empty_cells", F.lit(0)).cast("long").alias("empty_cells"),
            F.coalesce("capitalised", F.lit(0)).cast("long").alias("capitalised"),
            F.coalesce("multi_team_players", F.lit(0)).cast("long").alias("multi_team_players"),
        )
    )
    return out.withColumn(
        "ok",
        (F.col("empty_cells") == 0) & (F.col("capitalised") == 0) & (F.col("multi_team_players") == 0),
    )


# ---------------------------------------------------------------------------------------
# Seasons and leagues


def season_event_pairs(season_events: DataFrame) -> DataFrame:
    return season_events.select("season_id", "event_id").distinct()


def season_points(points: DataFrame, season_events: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Each player's measures summed over the events of each season they played in."""
    return (
        points.join(season_event_pairs(season_events), "event_id")
        .groupBy("season_id", "player", *apart)
        .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
    )


def _team_members(slots: DataFrame) -> DataFrame:
    """Distinct (league, team, player) with how often the player is listed in the team."""
    return slots.groupBy("league_id", "season_id", "team", "player").agg(
        F.count(F.lit(1)).alias("listed")
    )


def league_standings(slots: DataFrame, season_pts: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Ranked team table of every league over its season: a team's points sum its roster
    rows' season points (a player listed twice counts twice); ties share the truncated
    average of their positions.  A league has a table for each value of the columns ``apart``."""
    team_points = (
        slots.select("league_id", "season_id", "team", "player", *apart)
        .join(season_pts.select("season_id", "player", "points", *apart), ["season_id", "player", *apart], "left")
        .groupBy("league_id", "team", *apart)
        .agg(F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"))
    )
    return average_tie_rank(team_points, ["league_id", *apart], "points").select(
        "league_id", "team", "points", "rank", *apart
    )


def standings_corrections(match_versions: DataFrame, slots: DataFrame, season_events: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every league's table as first reported beside the final one.

    ``match_versions`` holds the first and the last record of each match, told apart by ``final``.
    Both go through one scoring plan, so the match log is read and shuffled once."""
    apart = ("final",)
    sides = mirror_sides(scored_matches(classified_matches(match_versions, rules)), keep=apart)
    points = season_points(player_event_points(sides, rules, apart=apart), season_events, apart)
    both = slots.withColumn("final", F.explode(F.array(F.lit(False), F.lit(True))))
    tables = league_standings(both, points, apart)

    def of(final: bool, column: str) -> F.Column:
        return F.max(F.when(F.col("final") == final, F.col(column)))

    return tables.groupBy("league_id", "team").agg(
        of(False, "points").alias("first_points"),
        of(False, "rank").alias("first_rank"),
        of(True, "points").alias("points"),
        of(True, "rank").alias("rank"),
    )


def draft_guide(current: DataFrame, points: DataFrame, season_events: DataFrame) -> DataFrame:
    """Per season and player scoring in it: in how many events that ended before the season began the
    player had scored, and the mean of their points there (null without any).

    An event ends with its last known play time, and a season starts with the first one of its
    events.  Each player's events and season starts are laid on one time line.  A running sum up to a season's
    start gives its row, so seasons are not paired with all earlier events."""
    pairs = season_event_pairs(season_events)
    spans = current.groupBy("event_id").agg(F.min("played_at").alias("started"), F.max("played_at").alias("ended"))
    starts = pairs.join(spans, "event_id").groupBy("season_id").agg(F.min("started").alias("at")).where("at is not null")
    scored = points.select("event_id", "player", "points")
    asked = scored.join(pairs, "event_id").select("season_id", "player").distinct().join(starts, "season_id")
    known = scored.join(spans, "event_id").select("player", F.col("ended").alias("at"), "points").where("at is not null")
    line = known.unionByName(asked, allowMissingColumns=True)
    # At equal times a season's start comes first: only events that ended before it count.
    earlier = Window.partitionBy("player").orderBy("at", F.col("season_id").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        line.withColumn("events", F.count("points").over(earlier))
        .withColumn("mean_points", F.sum("points").over(earlier) / F.col("events"))
        .where("season_id is not null")
        .select("season_id", "player", "events", F.col("mean_points").cast("double").alias("mean_points"))
    )


def _meeting(leagues: DataFrame, scored: DataFrame, scope: str, whole: bool = False) -> tuple[Callable, Callable, Callable]:
    """Functions that deal leagues and players to tasks, so that each league meets every player with measures in its ``scope``.

    The first two add ``league_block`` and ``player_block`` to leagues and players and repeat them for all
    blocks that they meet; the last one joins both.  One season can hold most leagues and most players, so a
    pair of blocks makes about ``BLOCK_ROWS`` squared rows at most.  With ``whole``, one task makes all rows of a league.

    Small inputs can make many rows here, so the number of tasks follows the rows to be made: Spark would
    choose it by the size of the inputs."""
    sizes = (
        leagues.groupBy(scope)
        .agg(F.count(F.lit(1)).alias("leagues"))
        .join(scored.groupBy(scope).agg(F.count(F.lit(1)).alias("players")), scope, "left")
        .select(scope, "leagues", F.coalesce("players", F.lit(0)).alias("players"))
    )
    pairs = F.col("leagues") * F.col("players")
    by_league, by_player = (pairs / BLOCK_ROWS**2, F.lit(1)) if whole else (F.col("leagues") / BLOCK_ROWS, F.col("players") / BLOCK_ROWS)
    blocks = sizes.select(
        scope,
        F.greatest(F.ceil(by_league), F.lit(1)).cast("long").alias("league_blocks"),
        F.greatest(F.ceil(by_player), F.lit(1)).cast("long").alias("player_blocks"),
    )
    made = sizes.agg(F.sum(pairs)).first()[0] or 0
    tasks = max(int(leagues.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * made // BLOCK_ROWS**2)

    def block(key: str, name: str) -> F.Column:
        return F.pmod(F.xxhash64(key), F.col(f"{name}_blocks")).alias(f"{name}_block")

    def every(name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}_blocks") - 1)).alias(f"{name}_block")

    def of_leagues(rows: DataFrame) -> DataFrame:
        return rows.join(blocks, scope).select(*rows.columns, block("league_id", "league"), every("player"))

    def of_players(rows: DataFrame) -> DataFrame:
        return rows.join(blocks, scope).select(*rows.columns, block("player", "player"), every("league"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        key = [scope, "league_block", "player_block"]
        return left.repartition(tasks, *key).join(right.repartition(tasks, *key), key)

    return of_leagues, of_players, joined


def league_results(slots: DataFrame, season_pts: DataFrame) -> DataFrame:
    """Season player table of every league in team-rank order: rostered players (idle
    ones with zeros) and scoring players on no team of the league.

    A team's standing is the sum of its rostered rows here (each already counts a player
    as often as listed), so the team ranks come from these rows.  Players on no team come
    last and in the same order in every league, so a season is ranked once, range by range: such a player's
    position is the season place, less the league's own players ahead, after all team rows.

    All rows of a league are made in one task, so they can be published without moving them again."""
    placed = place_in_order(season_pts, ["season_id"], [F.col("points").desc(), F.col("player")])
    on_team = (
        _team_members(slots)
        .join(placed, ["season_id", "player"], "left")
        .select(
            "league_id",
            "season_id",
            "player",
            "team",
            "place",
            *[(F.coalesce(F.col(m), F.lit(0)) * F.col("listed")).cast("long").alias(m) for m in MEASURES],
        )
    )
    team_points = on_team.groupBy("league_id", "team").agg(F.sum("points").alias("points"))
    team_rank = average_tie_rank(team_points, ["league_id"], "points", "team_rank")
    in_league = Window.partitionBy("league_id").orderBy("team_rank", F.col("points").desc(), "player", "team")
    ranked = on_team.join(team_rank.select("league_id", "team", "team_rank"), ["league_id", "team"]).withColumn(
        "position", F.row_number().over(in_league).cast("long")
    )
    leagues = on_team.groupBy("league_id", "season_id").agg(
        F.count(F.lit(1)).alias("team_rows"), F.collect_set("place").alias("rostered_places")
    )
    of_leagues, of_players, joined = _meeting(leagues, placed, "season_id", whole=True)
    measured = ["season_id", "player", *MEASURES]
    own = of_leagues(ranked.select(*measured, "league_id", "team", "position")).withColumnRenamed("league_id", "own_league")
    players = of_players(placed.select(*measured, "place")).unionByName(own, allowMissingColumns=True)
    ahead = F.size(F.filter("rostered_places", lambda place: place < F.col("place")))
    unrostered = F.col("own_league").isNull() & ~F.array_contains("rostered_places", F.col("place"))
    return joined(of_leagues(leagues), players).where(unrostered | (F.col("own_league") == F.col("league_id"))).select(
        "league_id",
        "player",
        F.coalesce("team", F.lit(NO_TEAM)).alias("team"),
        *MEASURES,
        F.coalesce("position", F.col("team_rows") + F.col("place") - ahead).alias("position"),
    )


def league_event_results(
    slots: DataFrame, points: DataFrame, season_events: DataFrame
) -> DataFrame:
    """Per league and per event of its season: every rostered (player, team) with that
    event's measures (0 when idle), plus 'no team' rows for scoring players on no team."""
    pairs = season_event_pairs(season_events)
    on_team = (
        _team_members(slots)
        .join(pairs, "season_id")
        .join(points, ["event_id", "player"], "left")
        .select(
            "league_id",
            "event_id",
            "player",
            "team",
            *[
                (F.coalesce(F.col(m), F.lit(0)) * F.col("listed")).cast("long").alias(m)
                for m in MEASURES
            ],
        )
    )
    leagues = slots.groupBy("league_id", "season_id").agg(F.collect_set("player").alias("rostered")).join(pairs, "season_id")
    of_leagues, of_players, joined = _meeting(leagues, points, "event_id")
    no_team = joined(of_leagues(leagues), of_players(points)).where(~F.array_contains("rostered", F.col("player"))).select(
        "league_id", "event_id", "player", F.lit(NO_TEAM).alias("team"), *MEASURES
    )
    return on_team.unionByName(no_team)


def league_event_team_points(
    slots: DataFrame, points: DataFrame, season_events: DataFrame
) -> DataFrame:
    """Each team's points within each event of its league's season (0 when idle).

    Computed straight from the team members, without building the 'no team' rows."""
    members = _team_members(slots)
    pairs = season_event_pairs(season_events)
    return (
        members.join(pairs, "season_id")
        .join(points.select("event_id", "player", "points"), ["event_id", "player"], "left")
        .groupBy("league_id", "event_id", "team")
        .agg(
            F.sum(F.coalesce(F.col("points"), F.lit(0)) * F.col("listed")).cast("long").alias("points")
        )
    )


def event_order(current: DataFrame, season_events: DataFrame) -> DataFrame:
    """Place of each event in its season: by earliest known play time (events with none
    last), ties by event_id."""
    first_played = current.groupBy("event_id").agg(F.min("played_at").alias("first_played"))
    pairs = season_event_pairs(season_events).join(first_played, "event_id", "left")
    w = Window.partitionBy("season_id").orderBy(
        F.col("first_played").asc_nulls_last(), F.col("event_id")
    )
    return pairs.withColumn("event_no", F.row_number().over(w).cast("long"))


def standings_history(
    slots: DataFrame, event_team_points: DataFrame, order: DataFrame
) -> DataFrame:
    """How each league table stood after each event of its season."""
    teams = slots.select("league_id", "season_id", "team").distinct()
    per_event = (
        teams.join(order.select("season_id", "event_id", "event_no"), "season_id")
        .join(event_team_points, ["league_id", "event_id", "team"], "left")
        .withColumn("points", F.coalesce("points", F.lit(0)))
    )
    running = Window.partitionBy("league_id", "team").orderBy("event_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = per_event.withColumn("points", F.sum("points").over(running).cast("long"))
    return average_tie_rank(cumulative, ["league_id", "event_no"], "points").select(
        "league_id", "event_no", "event_id", "team", "points", "rank"
    )


def idle_roster_players(slots: DataFrame, points: DataFrame, season_events: DataFrame) -> DataFrame:
    """Rostered players with no fantasy row in any event of their league's season."""
    season_players = (
        points.select("event_id", "player")
        .join(season_event_pairs(season_events), "event_id")
        .select("season_id", "player")
        .distinct()
    )
    return (
        slots.select("league_id", "season_id", "team", "player")
        .join(season_players, ["season_id", "player"], "left_anti")
        .select("league_id", "team", "player")
        .distinct()
    )


def player_ownership(slots: DataFrame, season_pts: DataFrame) -> DataFrame:
    """Per season and rostered player: how many leagues roster them, and season points."""
    owned = slots.groupBy("season_id", "player").agg(
        F.count_distinct("league_id").alias("leagues")
    )
    return owned.join(
        season_pts.select("season_id", "player", "points"), ["season_id", "player"], "left"
    ).select(
        "season_id",
        "player",
        F.col("leagues").cast("long").alias("leagues"),
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
    )


def standings_with_logos(standings: DataFrame, team_logos: DataFrame) -> DataFrame:
    """League standings with each team's logo (exact name match; null when none).

    The logo table is a small dimension; the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise."""
    logos = team_logos.select("team", "logo").dropDuplicates(["team"])
    return standings.join(logos, "team", "left").select(
        "league_id", "team", "points", "rank", "logo"
    )
