"""Resolve chat questions to the days of data they refer to.

Each question names a period ('today' ... 'last month') or mentions dates.
Periods are relative to the latest day with data of the question's station
(any station when it names none). The resolved days select the daily
summaries a chat answer is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.operators.coverage import PERIODS, available_days, period_bounds

# A date mention: YYYY-MM-DD or YYYY_MM_DD.
DATE_MENTION = r"(\d{4}-\d{2}-\d{2}|\d{4}_\d{2}_\d{2})"


def question_context(questions: DataFrame, readings: DataFrame) -> DataFrame:
    """Days of data each question refers to, sorted, with their count.

    Periods are tried in order as case-insensitive substrings; the first
    with days wins. Otherwise date mentions that are real days with data
    are used: one gives that day, several give the days with data from the
    first to the last mention. Work is joins on (scope, day) over tables
    bounded by questions x days of one period, never readings x questions.
    """
    station_days = available_days(readings).select(F.col("station_id").alias("scope"), "day")
    any_days = station_days.select("day").distinct().select(F.lit(None).cast("string").alias("scope"), "day")
    scope_days = station_days.unionByName(any_days)
    latest = scope_days.groupBy("scope").agg(F.max("day").alias("_latest"))

    q = questions.select("question_id", F.col("station_id").alias("scope"), F.lower("text").alias("_text"))
    q = q.join(latest, q["scope"].eqNullSafe(latest["scope"]), "left").select(q["question_id"], q["scope"], "_text", "_latest")

    bounds = period_bounds(F.col("_latest"))
    candidates = [
        F.when(F.col("_text").contains(p) & F.col("_latest").isNotNull(),
               F.struct(F.lit(rank).alias("rank"), bounds[p][0].alias("lo"), bounds[p][1].alias("hi"),
                        F.lit(p == "yesterday").alias("any_day")))
        for rank, p in enumerate(PERIODS)
    ]
    by_period = q.select("question_id", "scope", F.explode(F.filter(F.array(*candidates), lambda c: c.isNotNull())).alias("_c"))

    mentions = q.select("question_id", "scope", F.posexplode(F.regexp_extract_all("_text", F.lit(DATE_MENTION), 1)).alias("_pos", "_m"))
    mentions = mentions.withColumn("day", F.try_to_date(F.regexp_replace("_m", "_", "-"), "yyyy-MM-dd")).where(
        F.col("day").isNotNull()
    )
    sd = scope_days.select(F.col("scope").alias("_s"), F.col("day").alias("_d"), F.lit(True).alias("_has"))
    on_data = (F.col("day") == F.col("_d")) & F.col("scope").eqNullSafe(F.col("_s"))
    valid = mentions.join(sd, on_data).select("question_id", "scope", "_pos", "day")
    ends = valid.groupBy("question_id", "scope").agg(
        F.min_by("day", "_pos").alias("lo"), F.max_by("day", "_pos").alias("hi"), F.count(F.lit(1)).alias("_k")
    )
    by_mention = ends.where(F.col("lo") <= F.col("hi")).select(
        "question_id", "scope",
        F.struct(F.lit(len(PERIODS)).alias("rank"), "lo", "hi", F.lit(False).alias("any_day")).alias("_c"),
    )

    cand = by_period.unionByName(by_mention).select("question_id", "scope", "_c.*")
    days = cand.select("question_id", "scope", "rank", "any_day", F.explode(F.sequence("lo", "hi")).alias("day"))
    kept = days.join(sd, on_data, "left").where(F.col("_has") | F.col("any_day")).select(
        "question_id", "rank", "day"
    ).distinct()
    best = kept.groupBy("question_id").agg(F.min("rank").alias("rank"))
    chosen = kept.join(best, ["question_id", "rank"]).groupBy("question_id").agg(
        F.array_sort(F.collect_list("day")).alias("days")
    )
    return questions.select("question_id").join(chosen, "question_id", "left").select(
        "question_id", F.coalesce("days", F.array().cast("array<date>")).alias("days")
    ).withColumn("n_days", F.size("days").cast("int"))


def question_summaries(context: DataFrame, questions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each question's daily summary records for its resolved days, joined in date order.

    ``context`` is ``question_context``'s output, ``summaries`` one JSON
    record per (station_id, date). A question naming no station gets every
    station's records for its days. A question's records are bounded by its
    days (a month at most) times the stations. Questions that ask for the same
    days of the same station share one text, which is put together once.
    """
    scopes = questions.select("question_id", F.col("station_id").alias("scope"))
    asked = context.select("question_id", "days").join(scopes, "question_id").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("scope", "days"))).alias("_asked"))
    # The smallest id among questions that ask for the same stands for them all.
    shared = asked.groupBy("_asked").agg(F.min("question_id").alias("_first"))
    wanted = shared.select("_first", F.explode("_asked").alias("_a")).select(
        "_first", F.col("_a.scope").alias("_scope"), F.explode("_a.days").alias("date"))
    records = summaries.select("station_id", "date", "summary")
    of_all = wanted.where(F.col("_scope").isNull()).drop("_scope").join(records, "date")
    of_one = wanted.where(F.col("_scope").isNotNull()).withColumnRenamed("_scope", "station_id").join(records, ["station_id", "date"])
    texts = of_all.unionByName(of_one).groupBy("_first").agg(
        F.array_sort(F.collect_list(F.struct("date", "station_id", "summary"))).alias("_r")).select(
        "_first", F.size("_r").alias("_n"), F.concat_ws("\n", F.transform("_r", lambda r: r["summary"])).alias("_text"))
    places = asked.join(shared, "_asked").select("question_id", "_first")
    return context.select("question_id", "n_days").join(places, "question_id", "left").join(texts, "_first", "left").select(
        "question_id", "n_days", F.coalesce("_n", F.lit(0)).cast("int").alias("n_records"),
        F.coalesce("_text", F.lit("")).alias("context"),
    )
