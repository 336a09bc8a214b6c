import csv
import io
import math
import os
import random
import re
from datetime import datetime

import pandas as pd
import pytest

from topicpulse.plans import snapshots as sp

HEADER = ",window,title,avg(sentiment_score)"
ROW_RE = re.compile(
    r"Row\(start=datetime\.datetime\(([0-9, ]+)\), end=datetime\.datetime\(([0-9, ]+)\)\)\Z"
)
NUM_RE = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


def brute_parse(body):
    """Plain-Python reading of a snapshot body; None when it is not complete."""
    if not body.endswith("\n"):
        return None
    lines = body.split("\n", 1)
    if lines[0] != HEADER:
        return None
    out = []
    try:
        reader = csv.reader(io.StringIO(lines[1], newline=""), strict=True)
        for rec in reader:
            if len(rec) != 4 or not re.fullmatch(r"-?[0-9]+", rec[0]):
                return None
            m = ROW_RE.match(rec[1])
            if not m or not NUM_RE.match(rec[3]):
                return None
            start, end = (datetime(*[int(x) for x in g.split(", ")]) for g in m.groups())
            out.append((int(rec[0]), start, end, rec[2], float(rec[3])))
    except csv.Error:
        return None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = pd.read_parquet(os.path.join(d, "snapshot_files.parquet"))
    expected, rejected = {}, set()
    for f in files.itertuples():
        rows = brute_parse(f.body)
        if rows is None:
            rejected.add(f.file_id)
        for r in rows or []:
            expected[(f.file_id, r[0])] = r[1:]
    got = {(r.file_id, r.row_idx): (r.window_start, r.window_end, r.title, r.avg_score)
           for r in sp.parse_snapshot_files(spark, d).collect()}
    assert got == expected
    rej = {r.file_id: r.body_bytes for r in sp.snapshot_rejects(spark, d).collect()}
    assert set(rej) == rejected
    for f in files.itertuples():
        if f.file_id in rej:
            assert rej[f.file_id] == len(f.body.encode("utf-8"))


def test_snapshot_edge_cases(spark, table_dir):
    # Made-up snapshot bodies: quoted titles, a header-only file, a cut-off file.
    w = '"Row(start=datetime.datetime(2026, 3, 9, 22, 8, 50), end=datetime.datetime(2026, 3, 9, 22, 9, 20, 5))"'
    good = HEADER + f'\n0,{w},"a,b",0.615\n1,{w},"say ""hi""",0.615\n2,{w},,0.125\n3,{w},None,1.0\n'
    header_only = HEADER + "\n"
    cut = HEADER + f"\n0,{w},x,0.5\n1,{w},y,0.4"
    t = datetime(2026, 3, 9, 14, 0, 0)
    d = table_dir(snapshot_files=(
        [(1, t, good), (2, t.replace(minute=1), header_only), (3, t.replace(minute=2), cut)],
        "file_id long, written_at timestamp, body string",
    ))
    board = sp.snapshot_leaderboard(spark, d).orderBy("rank").collect()
    assert [(r.title, r.score_label) for r in board] == [("None", "1.0"), ("a,b", "0.62"), ('say "hi"', "0.62"), ("", "0.12")]
    rows = {r.row_idx: r for r in sp.parse_snapshot_files(spark, d).collect()}
    assert rows[0].window_end == datetime(2026, 3, 9, 22, 9, 20, 5)
    assert {r.file_id for r in sp.snapshot_rejects(spark, d).collect()} == {3}
    # The newest complete file is header-only, so the latest leaderboard is empty.
    assert sp.latest_snapshot_leaderboard(spark, d).count() == 0


def test_latest_snapshot_skips_cut_files(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    files = pd.read_parquet(os.path.join(d, "snapshot_files.parquet"))
    complete = [f for f in files.itertuples() if brute_parse(f.body) is not None]
    newest = max(complete, key=lambda f: (f.written_at, f.file_id))
    expected = sorted(brute_parse(newest.body), key=lambda r: (-r[4], r[3], r[0]))
    got = sp.latest_snapshot_leaderboard(spark, d).orderBy("rank").collect()
    assert [r.title for r in got] == [r[3] for r in expected]
    assert all(math.isclose(a.avg_score, b[4]) for a, b in zip(got, expected))


def random_body(rng):
    """A made-up snapshot body: quoted titles with commas, quotes and line breaks; sometimes cut short."""
    lines = [HEADER]
    for i in range(rng.randrange(0, 6)):
        title = "".join(rng.choice(['a', '好', ',', '"', '\n', ' ', 'None']) for _ in range(rng.randrange(0, 5)))
        field = '"' + title.replace('"', '""') + '"' if any(c in title for c in ',"\n') else title
        second = rng.choice(["", ", 5", ", 5, 120"])
        window = f'"Row(start=datetime.datetime(2026, 3, 9, 22, 8{second}), end=datetime.datetime(2026, 3, 9, 22, 9))"'
        lines.append(f"{i},{window},{field},{rng.choice(['0.5', '1.0', '0.125', '1e-05', 'x'])}")
    body = "\n".join(lines) + "\n"
    return body[: rng.randrange(len(body))] if rng.random() < 0.3 else body


def test_generated_bodies_match_python(spark, table_dir):
    rng = random.Random(5)
    bodies = [random_body(rng) for _ in range(300)]
    t = datetime(2026, 3, 9, 14, 0, 0)
    d = table_dir(snapshot_files=([(i, t, b) for i, b in enumerate(bodies)], "file_id long, written_at timestamp, body string"))
    got = {(r.file_id, r.row_idx): (r.window_start, r.window_end, r.title, r.avg_score)
           for r in sp.parse_snapshot_files(spark, d).collect()}
    rejected = {r.file_id for r in sp.snapshot_rejects(spark, d).collect()}
    want, want_rejected = {}, set()
    for i, b in enumerate(bodies):
        rows = brute_parse(b)
        if rows is None:
            want_rejected.add(i)
        for r in rows or []:
            want[(i, r[0])] = r[1:]
    assert rejected == want_rejected
    assert got == want


def test_long_snapshot_body(spark, table_dir):
    # A made-up snapshot of one window with many titles, some quoted.
    w = '"Row(start=datetime.datetime(2026, 3, 9, 22, 8, 50), end=datetime.datetime(2026, 3, 9, 22, 9, 20))"'
    lines = [f'{i},{w},"t,{i}",0.{i % 97:02d}' if i % 3 == 0 else f"{i},{w},t{i},0.5" for i in range(20000)]
    body = HEADER + "\n" + "\n".join(lines) + "\n"
    t = datetime(2026, 3, 9, 14, 0, 0)
    d = table_dir(snapshot_files=([(1, t, body), (2, t, body[:-1])], "file_id long, written_at timestamp, body string"))
    assert sp.parse_snapshot_files(spark, d).count() == 20000
    assert {r.file_id for r in sp.snapshot_rejects(spark, d).collect()} == {2}
