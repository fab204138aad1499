"""Pick'em spreadsheets: one row per sheet row of each contest's round tab.

Row 0 of a tab is the header: two unused cells, then one predictor name per column.  Body
rows come in blocks: a block header (a label and an empty second cell), player rows (a
tag, a non-empty second cell, then one mark per predictor), in playoff tabs a ``score``
row (``<won>-<lost>`` per predictor) and spacers.  An empty cell counts as missing.

Every tab is parsed in one pass: a single exchange clusters the rows by tab, and window
functions over that clustering carry the header, the current block and the block's score
row to every row, so no join is needed to put a pick together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.functions.ranges import range_bounds
from scorekeep.functions.scoring import is_score_text, score_part

TAB = ["contest_id", "round"]
FIRST_PICK_COLUMN = 2


def _missing_to_null(cells: F.Column) -> F.Column:
    return F.transform(cells, lambda c: F.nullif(c, F.lit("")))


def parse_tabs(sheet_rows: DataFrame) -> DataFrame:
    """Annotate every sheet row with its kind, its block and the cells it is read with.

    Added columns: ``kind`` ('header', 'block', 'score', 'player', 'other'), ``match``
    (label of the current block), ``block_row`` (row_no of the current block header),
    ``header_cells`` (the tab's row 0) and ``score_cells`` (the block's first score row).
    """
    cells = _missing_to_null(F.col("cells"))
    label = F.get(cells, 0)
    second = F.get(cells, 1)
    body = (F.col("row_no") > 0) & label.isNotNull()
    kind = (
        F.when(F.col("row_no") == 0, F.lit("header"))
        .when(body & (label == "score"), F.lit("score"))
        .when(body & second.isNull(), F.lit("block"))
        .when(body, F.lit("player"))
        .otherwise(F.lit("other"))
    )
    ordered = Window.partitionBy(*TAB).orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole_tab = Window.partitionBy(*TAB)
    rows = sheet_rows.select(*TAB, "row_no", "cells", cells.alias("marks"), label.alias("label"), kind.alias("kind"))
    rows = rows.select(
        "*",
        F.last(F.when(F.col("kind") == "block", F.col("label")), ignorenulls=True)
        .over(ordered)
        .alias("match"),
        F.last(F.when(F.col("kind") == "block", F.col("row_no")), ignorenulls=True)
        .over(ordered)
        .alias("block_row"),
        F.first(F.when(F.col("kind") == "header", F.col("marks")), ignorenulls=True)
        .over(whole_tab)
        .alias("header_cells"),
    )
    block = Window.partitionBy(*TAB, "block_row").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumn(
        "score_cells",
        F.first(F.when(F.col("kind") == "score", F.col("marks")), ignorenulls=True).over(block),
    )


def sheet_predictors(sheet_rows: DataFrame) -> DataFrame:
    """Predictor names of each tab by column position, lower-cased, from row 0."""
    header = sheet_rows.filter(F.col("row_no") == 0).select(
        *TAB, F.posexplode("cells").alias("position", "cell")
    )
    return header.filter((F.col("position") >= FIRST_PICK_COLUMN) & (F.col("cell") != "")).select(
        *TAB,
        F.col("position").cast("long").alias("position"),
        F.lower("cell").alias("predictor"),
    )


def picks_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per pick: a non-missing mark of a player row inside a block, under a
    named predictor column, with the predicted score of the block when readable."""
    players = parsed.filter((F.col("kind") == "player") & F.col("block_row").isNotNull())
    marks = players.select(
        *TAB,
        "match",
        "row_no",
        F.col("label").alias("player"),
        "header_cells",
        "score_cells",
        F.posexplode("marks").alias("position", "mark"),
    )
    predictor = F.get(F.col("header_cells"), F.col("position"))
    score_cell = F.get(F.col("score_cells"), F.col("position"))
    return marks.filter(
        (F.col("position") >= FIRST_PICK_COLUMN) & F.col("mark").isNotNull() & predictor.isNotNull()
    ).select(
        *TAB,
        "match",
        "row_no",
        F.col("position").cast("long").alias("position"),
        "player",
        F.lower(predictor).alias("predictor"),
        score_part(score_cell, 1).alias("won"),
        score_part(score_cell, 2).alias("lost"),
    )


def sheet_picks(sheet_rows: DataFrame) -> DataFrame:
    return picks_from_parsed(parse_tabs(sheet_rows))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rows and cells that cannot be read: player rows above the first block header, and
    non-missing score cells that are not two integers joined by '-'."""
    orphans = parsed.filter((F.col("kind") == "player") & F.col("block_row").isNull()).select(
        *TAB,
        "row_no",
        F.lit(None).cast("long").alias("position"),
        F.col("label").alias("cell"),
        F.lit("player_before_block").alias("reason"),
    )
    score_cells = parsed.filter(F.col("kind") == "score").select(
        *TAB, "row_no", F.posexplode("marks").alias("position", "cell")
    )
    bad = score_cells.filter(
        (F.col("position") >= FIRST_PICK_COLUMN)
        & F.col("cell").isNotNull()
        & ~is_score_text(F.col("cell"))
    ).select(
        *TAB,
        "row_no",
        F.col("position").cast("long").alias("position"),
        "cell",
        F.lit("bad_score").alias("reason"),
    )
    return orphans.unionByName(bad)


def sheet_quarantine(sheet_rows: DataFrame) -> DataFrame:
    return quarantine_from_parsed(parse_tabs(sheet_rows))


def range_width(sheet_range: F.Column) -> F.Column:
    """Columns spanned by a range like 'B:H'; null when it can't be read."""
    first, last = range_bounds(sheet_range)
    return (last - first + 1).cast("int")


def unreadable_ranges(contests: DataFrame) -> DataFrame:
    """Contests whose column range doesn't name two columns in order, so that no cell is theirs."""
    return contests.where(range_width(F.col("sheet_range")).isNull()).select("contest_id", "title", "sheet_range")


def cut_to_range(tabs: DataFrame, contests: DataFrame) -> DataFrame:
    """Rows of whole tabs, whose cells start at column A, with only the cells of the contest's range.

    Tabs of unknown contests, and of those with an unreadable range, are left out."""
    first, last = range_bounds(F.col("sheet_range"))
    bounds = contests.select("contest_id", first.cast("int").alias("first"), last.cast("int").alias("last"))
    inside = tabs.join(bounds.where("first is not null"), "contest_id")
    return inside.withColumn("cells", F.slice("cells", F.col("first"), F.col("last") - F.col("first") + 1)).drop("first", "last")


def sheet_range_overflow(sheet_rows: DataFrame, contests: DataFrame) -> DataFrame:
    """Non-empty cells outside the contest's declared range, or past the header row's last
    non-empty cell; scoring ignores them."""
    header_last = F.array_max(
        F.transform(F.col("cells"), lambda c, i: F.when(c != "", i))
    )
    whole_tab = Window.partitionBy(*TAB)
    rows = sheet_rows.withColumn(
        "header_last",
        F.max(F.when(F.col("row_no") == 0, header_last)).over(whole_tab),
    ).join(
        contests.select("contest_id", range_width(F.col("sheet_range")).alias("width")),
        "contest_id",
    )
    cells = rows.select(
        *TAB, "row_no", "width", "header_last", F.posexplode("cells").alias("position", "cell")
    )
    outside = (F.col("position") >= F.col("width")) | F.coalesce(
        F.col("position") > F.col("header_last"), F.lit(False)
    )
    return cells.filter((F.col("cell") != "") & outside).select(
        *TAB, "row_no", F.col("position").cast("long").alias("position"), "cell"
    )


def contest_participation(parsed: DataFrame, picks: DataFrame, contests: DataFrame) -> DataFrame:
    """Per contest: tabs with any row past the header, distinct predictors, picks, and
    whether the sheet is a copy."""
    tabs = (
        parsed.filter(F.col("row_no") > 0)
        .groupBy("contest_id")
        .agg(F.count_distinct("round").alias("tabs"))
    )
    names = (
        parsed.filter(F.col("kind") == "header")
        .select("contest_id", F.posexplode("marks").alias("position", "cell"))
        .filter((F.col("position") >= FIRST_PICK_COLUMN) & F.col("cell").isNotNull())
        .groupBy("contest_id")
        .agg(F.count_distinct(F.lower("cell")).alias("predictors"))
    )
    pick_counts = picks.groupBy("contest_id").agg(F.count(F.lit(1)).alias("picks"))
    return (
        contests.select("contest_id", "event_id", "title")
        .join(tabs, "contest_id", "left")
        .join(names, "contest_id", "left")
        .join(pick_counts, "contest_id", "left")
        .select(
            "contest_id",
            "event_id",
            F.coalesce("tabs", F.lit(0)).cast("long").alias("tabs"),
            F.coalesce("predictors", F.lit(0)).cast("long").alias("predictors"),
            F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
            F.col("title").endswith(" (copy)").alias("copy"),
        )
    )
