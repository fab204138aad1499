"""Declared schemas of the raw tables and of the published outputs.

Reading with a declared schema keeps the scan free of inference passes and makes a
missing or retyped column fail at read time instead of deep inside a job.
"""

from pyspark.sql import types as T

PLAYER_REF = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("tag", T.StringType())]
)

MATCH_LOG = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("pla", PLAYER_REF),
        T.StructField("plb", PLAYER_REF),
        T.StructField("sca", T.LongType()),
        T.StructField("scb", T.LongType()),
        T.StructField("eventobj", T.StructType([T.StructField("fullname", T.StringType())])),
    ]
)

SEASON_EVENTS = T.StructType(
    [
        T.StructField("season_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("season_name", T.StringType()),
    ]
)

ROSTER_LINES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("season_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CONTESTS = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("sheet_range", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SHEET_ROWS = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("round", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

TEAM_LOGOS = T.StructType(
    [T.StructField("team", T.StringType()), T.StructField("logo", T.StringType())]
)

CURRENT_MATCHES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id_a", T.LongType()),
        T.StructField("tag_a", T.StringType()),
        T.StructField("id_b", T.LongType()),
        T.StructField("tag_b", T.StringType()),
        T.StructField("sca", T.LongType()),
        T.StructField("scb", T.LongType()),
        T.StructField("fullname", T.StringType()),
    ]
)

PLAYER_MATCHES = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("won", T.LongType()),
        T.StructField("lost", T.LongType()),
        T.StructField("winloss", T.LongType()),
        T.StructField("round", T.StringType()),
        T.StructField("round_points", T.LongType()),
    ]
)

STANDINGS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("round_points", T.LongType()),
        T.StructField("won_games", T.LongType()),
        T.StructField("lost_games", T.LongType()),
        T.StructField("points", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

LEADERBOARD = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("predictor", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("place", T.LongType()),
    ]
)

DAILY_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("matches", T.LongType()),
        T.StructField("games", T.LongType()),
    ]
)
