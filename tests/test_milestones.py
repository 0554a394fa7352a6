"""Team milestones: by hand, against brute force over several arrivals, and after a stop."""

import random
from datetime import datetime, timezone

from tallyflow.plans import streams
from tallyflow.sources.tables import SCORE_MESSAGES, new_work_dir
from tallyflow.streaming import milestones, sinks
from tallyflow.streaming.sources import message_stream

from .conftest import assert_same_rows, duck


def test_milestones_equal_sql(spark, small_dir):
    assert_same_rows(streams.team_milestone_job(spark, small_dir), duck(streams.TEAM_MILESTONES_SQL, small_dir))


def sent(rows):
    """Made-up messages from (number, publish second, team, score)."""
    return [(f"{i:06d}", datetime.fromtimestamp(s, timezone.utc), f"ann,{team},{score},5", (None, None)) for i, s, team, score in rows]


def expected(rows, step):
    totals, best, out = {}, {}, set()
    for i, second, team, score in sorted(rows, key=lambda r: (r[1], r[0])):
        totals[team] = totals.get(team, 0) + score
        passed = totals[team] // step * step
        if passed > best.get(team, 0):
            best[team] = passed
            out.add((team, passed, totals[team], second))
    return out


def table(df):
    rows = df.collect()
    found = {(r["team"], r["milestone"], r["total_score"], int(r["reached_at"].timestamp())) for r in rows}
    assert len(found) == len(rows)
    return found


def test_milestones_once_each_over_arrivals_and_a_stop(spark, monkeypatch):
    rng, root = random.Random(3), new_work_dir(spark, "t-milestones")
    rows = [(i, i // 7, rng.choice("abb"), rng.choice([-60, -20, 5, 30, 250])) for i in range(900)]

    def arrive(part):
        spark.createDataFrame(sent(part), SCORE_MESSAGES).write.mode("append").parquet(f"{root}/arrivals")
        sinks.run_to_end(milestones.start_score_intake(message_stream(spark, f"{root}/arrivals", None), f"{root}/scores", f"{root}/state"))

    def announce():
        return table(milestones.announce_milestones(spark, f"{root}/scores", f"{root}/tables", 100))

    arrive(rows[:300])
    assert announce() == expected(rows[:300], 100)
    arrive(rows[250:600])  # fifty messages are delivered again

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(milestones.versions, "commit", stop)
        try:
            announce()
        except KeyboardInterrupt:
            pass
    assert announce() == expected(rows[:600], 100) == announce()
    arrive(rows[600:])
    assert announce() == expected(rows, 100)


def test_falls_jumps_and_negative_totals(spark):
    # Made-up scores: below zero, exactly on a milestone, a fall and a second pass, two milestones at once.
    rows = [(i, s, "a", score) for i, (s, score) in enumerate([(0, -150), (0, 140), (1, 110), (1, -50), (2, 60), (3, 200), (3, -500), (4, 499)])]
    scores = spark.createDataFrame([(f"{i}", datetime.fromtimestamp(s, timezone.utc), t, n) for i, s, t, n in rows], milestones.SCORES)
    before = spark.createDataFrame([], "team string, held long, announced long")
    got = table(milestones.passed_milestones(scores, before, 100))
    assert got == expected(rows, 100) == {("a", 100, 100, 1), ("a", 300, 310, 3)}
    before = spark.createDataFrame([("a", 90, 300)], before.schema)
    assert table(milestones.passed_milestones(scores, before, 100)) == {("a", 400, 400, 3)}
