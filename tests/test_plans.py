"""Checks on physical plans: what runs in Python, what is read, and what is shuffled."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F
from tonetide.operators.mentions import with_mention_lists
from tonetide.plans import activity, common, foresight, tone


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def node_sections(plan: str, name: str) -> list[str]:
    """The detail sections of every plan node called ``name``."""
    return [sec for sec in plan.split("\n\n") if re.match(rf"\(\d+\) {name}\b", sec.strip())]


def test_flagship_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    frame = tone.daily_tone_frame(
        common.comments(spark, sf001), common.lexicon(spark, sf001), common.quotes(spark, sf001)
    )
    plan = formatted_plan(frame)
    assert "EvalPython" not in plan and "InPandas" not in plan
    scans = [s for s in node_sections(plan, "Scan parquet") if "forum_comments" in s]
    assert scans and all("ReadSchema: struct<comment_text:string,comment_time:timestamp_ntz>" in s for s in scans)
    assert all("IsNotNull(comment_text)" in s for s in scans)
    # One shuffle for the daily average; the prices are broadcast.
    shuffles = [s for s in node_sections(plan, "Exchange") if "hashpartitioning" in s]
    assert len(shuffles) == 1 and "comment_date" in shuffles[0]
    assert "BroadcastHashJoin" in plan


def test_snapshot_shuffle_carries_no_text(spark, sf001):
    for df in (activity.thread_tone(spark, sf001), tone.daily_tone_deduped(spark, sf001)):
        plan = formatted_plan(df)
        by_id = [s for s in node_sections(plan, "Exchange") if re.search(r"hashpartitioning\(comment_id", s)]
        assert by_id
        for sec in by_id:
            inputs = next(line for line in sec.splitlines() if line.startswith("Input"))
            assert "comment_text" not in inputs


def test_word_set_is_a_hashed_lookup(spark, sf001):
    scored = tone.score_comments(spark, sf001)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan


def test_topic_filter_runs_before_the_spread(spark, sf001):
    kept = common.comments(spark, sf001).where(F.col("comment_text").rlike("(?iu)dail"))
    plan = formatted_plan(kept)
    ids = [int(m.group(1)) for m in re.finditer(r"\((\d+)\) (Filter|Exchange)", plan)]
    names = [m.group(2) for m in re.finditer(r"\((\d+)\) (Filter|Exchange)", plan)]
    # Nodes are numbered from the scan upwards: the filter comes before the exchange.
    order = [n for _, n in sorted(zip(ids, names))]
    assert order.index("Filter") < order.index("Exchange")


def test_words_are_not_grouped_by_asset_and_day(spark, sf0001):
    plan = formatted_plan(foresight.words_before_price_moves(spark, sf0001))
    keys = [next(line for line in s.splitlines() if line.startswith("Keys")) for s in node_sections(plan, "HashAggregate")]
    by_word = [k for k in keys if "word#" in k]
    assert by_word and not any("symbol#" in k for k in by_word)


def test_tickers_are_looked_for_by_a_plain_search(spark):
    texts = ["née ÄB", "äb", "a b", "xab", "", None, "ab" * 3]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = with_mention_lists(df, "text", spark.createDataFrame([("AB",), ("ÄB",), ("b",)], "symbol string"))
    assert [r["symbols"] for r in found.orderBy("id").collect()] == [["b", "ÄB"], ["b", "ÄB"], ["b"], ["AB", "b"], [], [], ["AB", "b"]]
    # Finding a position steps through a text by characters, several times slower for each ticker.
    assert "instr(" not in formatted_plan(found)
