"""The index that a search page answers from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.plans.crawl_jobs import latest_page_rows, latest_ranks
from rankweave.plans.link_analysis import anchor_phrases, phrase_of

PAGES_PER_WORD = 10


def best_pages(words: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """``word, position, id, rank``: the ``k`` highest-ranked pages of each
    word in ``words(id, word)``, ties by id.

    Spark keeps ``k`` rows of a word in each task before it shuffles, so a word
    on every page is no large group."""
    order = Window.partitionBy("word").orderBy(F.desc("rank"), "id")
    placed = words.distinct().join(ranks, "id").withColumn("position", F.row_number().over(order))
    return placed.where(F.col("position") <= k).select("word", "position", "id", "rank")


def ranked_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """For each word, the ten highest-ranked pages of the latest crawl whose
    title, or a link from another page, has it."""
    titles = latest_page_rows(spark, tables).select(F.col("url").alias("id"), phrase_of("latest.title").alias("phrase"))
    phrases = anchor_phrases(spark, tables).select("id", "phrase").union(titles)
    words = phrases.select("id", F.explode(F.split("phrase", " ")).alias("word")).where("word <> ''")
    return best_pages(words, latest_ranks(spark, tables), PAGES_PER_WORD)
