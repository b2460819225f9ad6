import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sequences import Stage, find_sequences
from tidemark.plans.scan import ROWS_PER_BUCKET_CONF


def kind(letters):
    return F.col("kind").isin(*letters)


def matches(rows, stages, limit):
    """Every match of one key's rows ``(id, t, kind)``, found by trying each start and each number of rows."""
    found = []

    def follow(at, i, strict):
        """The row where stage ``i`` goes on after row ``at``."""
        later = [k for k in range(at + 1, len(rows)) if rows[k][2] in stages[i][1]]
        return later[:1] if not strict or later[:1] == [at + 1] else []

    def run(i, at, done):
        """Stage ``i`` has its first row at ``at``."""
        _, _, (least, most), _, together, _ = stages[i]
        first = at
        for n in range(1, most + 1):
            if n >= least:
                after(i, at, done | {i: (n, first, at)})
            step = follow(at, i, together)
            if not step:
                break
            at = step[0]

    def after(i, at, done):
        for k in range(i + 1, len(stages)):
            for start in follow(at, k, stages[k][3]):
                run(k, start, done)
            if not stages[k][5]:
                return
        found.append(done)

    for start, (_, _, letter) in enumerate(rows):
        for i, stage in enumerate(stages):
            if letter in stage[1]:
                run(i, start, {})
            if not stage[5]:
                break
    out = []
    for m in found:
        ends = [m[i] for i in sorted(m)]
        if rows[ends[-1][2]][1] - rows[ends[0][1]][1] < limit:
            out.append(tuple((m[i][0], rows[m[i][1]][0], rows[m[i][2]][0]) if i in m else (0, None, None) for i in range(len(stages))))
    return sorted(out, key=str)


PATTERNS = {  # name, kinds, times, strict, together, optional
    "repeated optional start": [("a", "ab", (2, 4), False, False, True), ("b", "c", (1, 1), True, False, False), ("c", "d", (1, 1), False, False, False)],
    "strict runs": [("a", "ab", (1, 3), False, True, False), ("b", "bc", (2, 2), True, True, False)],
    "optional middle and end": [("a", "a", (1, 1), False, False, False), ("b", "b", (1, 2), True, False, True),
                                ("c", "c", (1, 1), True, False, True), ("d", "da", (1, 2), False, False, True)],
    "one stage": [("a", "ad", (1, 2), False, False, False)],
}


@pytest.mark.parametrize("name", PATTERNS)
def test_matches_equal_a_search_of_all_starts(spark, buckets, name):
    stages = PATTERNS[name]
    draw = random.Random(name)
    users = {u: [(f"{u}{i}", 3 * i + draw.randrange(3), draw.choice("aabbccdx")) for i in range(n)]
             for u, n in (("u", 150), ("v", 9), ("w", 1), (None, 12))}
    df = spark.createDataFrame([(u, *r) for u, rows in users.items() for r in rows], "user string, id string, t long, kind string")
    got = find_sequences(df.repartition(3), ["user"], ["t", "id"],
                         [Stage(s[0], kind(s[1]), s[2], s[3], s[4], s[5]) for s in stages], ["id", "t"], within=("t", 30)).collect()
    for user, rows in users.items():
        own = [tuple((r[f"{s[0]}_count"], r[f"{s[0]}_first_id"], r[f"{s[0]}_last_id"]) for s in stages) for r in got if r.user == user]
        assert sorted(own, key=str) == matches(rows, stages, 30)
    assert len(got) > 10


def test_a_pattern_needs_something_to_match(spark):
    df = spark.createDataFrame([("u", 1, "a")], "user string, t long, kind string")
    with pytest.raises(ValueError):
        find_sequences(df, ["user"], ["t"], [Stage("a", kind("a"), optional=True)], ["t"])
    with pytest.raises(ValueError):
        find_sequences(df, ["user"], ["t"], [Stage("a", kind("a"), times=(0, 2))], ["t"])


def test_only_keys_of_several_buckets_are_cut(spark):
    rows = [(user, t) for user in range(20) for t in range(3)]
    stages = [Stage("a", F.col("t") == 0), Stage("b", F.col("t") == 2, strict=False)]

    def search(rows):
        found = find_sequences(spark.createDataFrame(rows, "user long, t long"), ["user"], ["t"], stages, ["t"])
        return found.count(), "Join" in found._jdf.queryExecution().executedPlan().toString()

    spark.conf.set(ROWS_PER_BUCKET_CONF, "5")
    try:
        assert search(rows) == (20, False)
        assert search(rows + [(0, t) for t in range(3, 30)]) == (20, True)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
