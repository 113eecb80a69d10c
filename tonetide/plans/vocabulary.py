"""What the comments' own words tell: candidates for topic keywords, and abbreviations that take a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.functions.text import tokenize
from tonetide.operators.comments import latest_snapshots
from tonetide.operators.mentions import asset_symbols, with_mention_lists
from tonetide.plans import common
from tonetide.plans.tone import LATEST_COMMENT_SNAPSHOTS_SQL, TOKENS_SQL


def suggested_topic_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """For each asset, the ``k`` words that most mark comments about it, by log-likelihood ratio.

    Counts are of current comments holding a word, about the asset and others. Words that contain the ticker are left out,
    since the topic filter finds those already.
    """
    rows = latest_snapshots(common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_text"))
    named = with_mention_lists(rows, "comment_text", asset_symbols(common.bars(spark, tables_dir)))
    # The null symbol stands for all comments, the null word for comments with any words or none.
    words = F.array_append(F.filter(F.array_distinct(tokenize("comment_text")), lambda w: w.rlike(r"\p{L}")), F.lit(None).cast("string"))
    pairs = named.select(F.array_append("symbols", F.lit(None).cast("string")).alias("symbols"), F.explode(words).alias("word"))
    counts = common.staged(pairs.select("word", F.explode("symbols").alias("symbol")).groupBy("symbol", "word").agg(F.count("*").alias("n")), "word_counts")
    total = counts.where("symbol IS NULL AND word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = counts.where("symbol IS NOT NULL AND word IS NOT NULL AND instr(word, lower(symbol)) = 0").withColumnRenamed("n", "n_own")
    assets = counts.where("symbol IS NOT NULL AND word IS NULL").select("symbol", F.col("n").alias("n_asset"))
    everywhere = counts.where("symbol IS NULL AND word IS NOT NULL").select("word", F.col("n").alias("n_word"))
    found = own.join(everywhere, "word").join(F.broadcast(assets), "symbol").withColumn("n_other", F.col("n_word") - F.col("n_own"))
    n, with_word, others = F.col("n_asset"), F.col("n_word"), F.lit(total) - F.col("n_asset")
    found = found.where(F.col("n_own") * others > F.col("n_other") * n)
    cells = [
        (F.col("n_own"), n, with_word),
        (n - F.col("n_own"), n, total - with_word),
        (F.col("n_other"), others, with_word),
        (others - F.col("n_other"), others, total - with_word),
    ]
    terms = [F.when(seen > 0, seen * F.log(seen.cast("double") * total / (row.cast("double") * column))).otherwise(0.0) for seen, row, column in cells]
    best = Window.partitionBy("symbol").orderBy(F.desc("score"), "word")
    scored = found.withColumn("score", 2 * (terms[0] + terms[1] + terms[2] + terms[3])).withColumn("rank", F.row_number().over(best))
    return scored.where(F.col("rank") <= k).select("symbol", "rank", "word", "n_own", "n_other", "score")


def learned_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words seen with a period at their end, and whether that marks an abbreviation and not the end of a sentence.

    An abbreviation nearly always has its period. The evidence for that, as a log-likelihood ratio, counts more for short
    words and for those with periods inside, and less the more often the word stands without one.
    """
    rows = latest_snapshots(common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_text"))
    piece = F.regexp_replace("piece", r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}.]+$", "")
    pieces = rows.select(F.explode(F.split(F.lower("comment_text"), r"[\s\p{Z}]+")).alias("piece")).select(piece.alias("piece"))
    words = pieces.select(F.regexp_replace("piece", r"\.+$", "").alias("word"), F.col("piece").endswith(".").alias("stopped"))
    counts = words.where(F.col("word").rlike(r"\p{L}")).groupBy("word").agg(F.count_if("stopped").alias("n_stopped"), F.count_if(~F.col("stopped")).alias("n_other"))
    counts = common.staged(counts, "stopped_words")
    stopped, other = (n or 0 for n in counts.agg(F.sum("n_stopped"), F.sum("n_other")).first())
    share = F.lit(stopped / max(stopped + other, 1))
    k, m = F.col("n_stopped"), F.col("n_other")
    likelihood = 2 * (k * F.log(0.99 / share) + F.when(m > 0, m * F.log(0.01 / (1 - share))).otherwise(0.0))
    letters = F.length(F.replace("word", F.lit("."), F.lit("")))
    weight = F.exp(-letters) * (F.length("word") - letters + 1) * F.pow(letters, -m)
    found = counts.where("n_stopped > 0").withColumn("log_likelihood", likelihood)
    return found.select("word", "n_stopped", "n_other", "log_likelihood", (F.col("log_likelihood") * weight >= 0.3).alias("is_abbreviation"))


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

SUGGESTED_TOPIC_KEYWORDS_SQL = f"""
WITH c AS (SELECT comment_id, comment_text, list_distinct({TOKENS_SQL.replace('TEXT', 'comment_text')}) AS words FROM ({LATEST_COMMENT_SNAPSHOTS_SQL})),
s AS (SELECT DISTINCT symbol FROM daily_bars WHERE symbol IS NOT NULL),
m AS (SELECT s.symbol, c.comment_id, c.words FROM c JOIN s ON strpos(lower(c.comment_text), lower(s.symbol)) > 0),
w AS (SELECT word, count(*) AS n_word FROM (SELECT unnest(words) AS word FROM c) WHERE regexp_matches(word, '\\p{{L}}') GROUP BY word),
o AS (SELECT symbol, word, count(*) AS a FROM (SELECT symbol, unnest(words) AS word FROM m) GROUP BY ALL),
t AS (SELECT o.symbol, o.word, a, n_word - a AS b, n - a AS c, (SELECT count(*) FROM c) - n - (n_word - a) AS d
      FROM o JOIN w USING (word) JOIN (SELECT symbol, count(*) AS n FROM m GROUP BY symbol) USING (symbol)
      WHERE strpos(o.word, lower(o.symbol)) = 0),
x AS (SELECT symbol, word, a AS n_own, b AS n_other,
             2 * (a * ln(a * (a + b + c + d) / ((a + c) * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * (a + b + c + d) / ((b + d) * (a + b))) ELSE 0 END
                  + CASE WHEN c > 0 THEN c * ln(c * (a + b + c + d) / ((a + c) * (c + d))) ELSE 0 END
                  + CASE WHEN d > 0 THEN d * ln(d * (a + b + c + d) / ((b + d) * (c + d))) ELSE 0 END) AS score
      FROM t WHERE a * (b + d) > b * (a + c))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(score, 9) DESC, word) AS rank, word, n_own, n_other, score
FROM x QUALIFY rank <= 20
"""

LEARNED_ABBREVIATIONS_SQL = rf"""
WITH p AS (SELECT regexp_replace(regexp_replace(unnest(string_split_regex(lower(comment_text), '[\s\p{{Z}}]+')), '^[^\p{{L}}\p{{Nd}}]+', ''),
                                 '[^\p{{L}}\p{{Nd}}.]+$', '') AS piece FROM ({LATEST_COMMENT_SNAPSHOTS_SQL})),
w AS (SELECT rtrim(piece, '.') AS word, count(*) FILTER (WHERE piece LIKE '%.') AS k, count(*) FILTER (WHERE piece NOT LIKE '%.') AS m
      FROM p WHERE regexp_matches(piece, '\p{{L}}') GROUP BY 1),
l AS (SELECT *, length(replace(word, '.', '')) AS c, length(word) - length(replace(word, '.', '')) AS i,
             2 * (k * ln(0.99 / p) + CASE WHEN m > 0 THEN m * ln(0.01 / (1 - p)) ELSE 0 END) AS log_likelihood
      FROM w, (SELECT sum(k) / sum(k + m) AS p FROM w) WHERE k > 0)
SELECT word, k AS n_stopped, m AS n_other, log_likelihood,
       log_likelihood * exp(-c) * (i + 1) * pow(c::DOUBLE, -m) >= 0.3 AS is_abbreviation FROM l
"""
