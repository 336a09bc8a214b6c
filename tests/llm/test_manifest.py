import hashlib

import pytest
from pyspark.sql import functions as F

from topicpulse.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_every_row_proves_the_root(spark, levels):
    """Group sizes around the powers of eight, a group of one row, null keys and repeated rows."""
    rows = [(i, name, "x") for name, n in (("en", 513), ("é", 65), ("z", 1), (None, 9), ("", 8)) for i in range(n)]
    rows += [(None, "en", "x"), (3, "en", "x")]
    df = spark.createDataFrame(rows, "key long, lang string, chunk string").withColumn("leaf", manifest.record_digest(F.col("key"), F.col("lang")))
    proved = manifest.prove(df.repartition(3), "lang", "key", "leaf", levels)
    assert proved.columns == ["key", "lang", "chunk", "leaf", "index", "subroot", "root", "proof"]
    got = proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("wrong", manifest.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.lang, []).append(r)
    subroots = {name: root_of([r.leaf for r in sorted(of, key=lambda r: (r.key is not None, r.key or 0, r.leaf))]) for name, of in groups.items()}
    root = root_of([subroots[name] for name in sorted(subroots, key=lambda n: (n is not None, (n or "").encode()))])
    assert len(got) == len(rows)
    assert all(r.subroot == subroots[r.lang] and r.root == root == r.folded != r.wrong for r in got)
    siblings = [x for r in got if r.lang == "z" for x in r.proof]
    assert len(siblings) == 1 and len(siblings[0].before + siblings[0].after) == 4 * 64


def test_records_and_small_tables(spark):
    df = spark.createDataFrame([(12, "aé", None)], "a long, b string, c string")
    leaf = df.select(manifest.record_digest(*map(F.col, "abc"))).first()[0]
    assert leaf == digest("2:12", "3:aé", "-")
    one = manifest.prove(df.withColumn("leaf", F.lit(leaf)), "b", "a", "leaf").withColumn("all", manifest.proof_digest(F.col("proof"))).first()
    assert (one.root, one.subroot, one.proof, one["all"]) == (leaf, leaf, [], digest())
    assert manifest.prove(df.withColumn("leaf", F.lit(leaf)).limit(0), "b", "a", "leaf").count() == 0
