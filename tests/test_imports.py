"""Jobs over tables imported from the service's files.  The files hold the made-up league of
``test_golden``, so its hand-worked results must come out again."""

import json
import os

from scorekeep import jobs, schemas
from tests.test_golden import MATCHES, rows


def write_payload(path, matches):
    """One fetch of an event, newest match first; the service gives its matches no ids."""
    path.parent.mkdir(parents=True, exist_ok=True)
    objects = [
        {"date": f"2024-01-{n:02}T00:00:00Z", "pla": {"tag": a}, "plb": {"tag": b}, "sca": sca, "scb": scb,
         "eventobj": {"fullname": stage}}
        for n, _, a, sca, scb, b, stage in reversed(matches)
    ]
    path.write_text(json.dumps({"objects": objects}))


def test_only_the_declared_columns_of_whole_tabs_count(spark, tmp_path):
    # Made-up tabs from column A on: contest 1 has its cells from B to AA, 2 and 3 have ranges that can't be read.
    wide = [""] * 23
    tab = [["Zoe", "", "", "Ann", *wide[1:], "Ben", "Outsider"], ["x", "Group A"], ["x", "ada", "T", "x", *wide[1:], "x", "x"]]
    (tmp_path / "sheets").mkdir()
    documents = [{"contest_id": i, "round": "Ro24", "values": tab} for i in (1, 2, 3)]
    (tmp_path / "sheets" / "tabs.json").write_text("\n".join(map(json.dumps, documents)))
    write_payload(tmp_path / "matches" / "event_id=1" / "late.json", [match for match in MATCHES if match[1] == 1])
    contests = [(i, 1, "Cup", cells, None) for i, cells in ((1, "B:AA"), (2, "H:B"), (3, "all"))]
    board = jobs.leaderboard_from_files(spark, str(tmp_path), spark.createDataFrame(contests, schemas.CONTESTS))
    assert rows(board, ["place", "predictor"]) == [(1, "ann", 1, 1), (1, "ben", 1, 1)]
