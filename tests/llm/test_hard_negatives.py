import math
import random

import pytest
from pyspark.sql import functions as F

from topicpulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, shard string"


def brute_force(rows, percent=80):
    """Score every pair."""
    use = [(i, m, [math.floor(256 * x) for x in v]) for i, m, v, _ in rows if None not in (i, m, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, own, v in use:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in use if i != a)
        for score, p, _ in [s for s in scored if s[2] == own][:5]:
            hard = [s for s in scored if s[2] != own and percent * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("values", [400, 10_000_000])
def test_all_hard_negatives_are_found(spark, values):
    """Coarse vectors, so that many scores tie, with one label on half of the rows and some odd vectors."""
    draw = random.Random(5)
    rows = [(i, draw.choice([0, 0, 0, 1, 2, 3]), [draw.randrange(-1, 6) / 8 for _ in range(11)], "x") for i in range(300)]
    rows += [(300 + i, 1, v, "x") for i, v in enumerate([None, [], [0.5], [None] * 11, [math.nan] * 11, [math.inf] + [0.1] * 10, [0.0] * 11, [-1.0] * 11])]
    rows += [(400, None, [0.5] * 11, "x"), (None, 1, [0.5] * 11, "x"), (410, 9, [0.5] * 11, "x")]
    df = spark.createDataFrame([*rows, *rows[:40]], SCHEMA)  # repeated rows count once
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, shard_values=values)
    want = brute_force(rows)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_few_rows(spark):
    df = spark.createDataFrame([(0, 1, [1.0], "")], SCHEMA)
    assert hard_negatives.mine(df, F.lit(True)).count() == hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(False)).count() == 0
