"""The chance that a player stays away for the next week, learned from earlier weeks.

Players are described at several past points in time by what they had done until then,
and labelled by whether they came back within a week. One aggregation over the events
gives the descriptions of all these points.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.timeparts import DAY_MS, HOUR_MS

RECENT_DAYS, AWAY_DAYS = 14, 7
FEATURES = ["away", "last_day", "last_three_days", "last_week", "active_days", "known_for"]


def snapshots(events: DataFrame, times: list[int]) -> DataFrame:
    """``at, user_id, last_seen, stayed_away`` and ``FEATURES`` of every signed-in player at each of
    ``times`` (epoch milliseconds) who was active in the two weeks before it."""
    time = F.col("timestamp")

    def described(at: int) -> Column:
        before = lambda days: F.log1p(F.count(F.when((time >= at - days * DAY_MS) & (time < at), 1)).cast("double"))
        day = F.floor((F.lit(at - 1) - time) / DAY_MS).cast("int")
        last = F.max(F.when(time < at, time))
        return F.struct(
            F.lit(at).alias("at"), last.alias("last_seen"),
            F.max(F.when((time >= at) & (time < at + AWAY_DAYS * DAY_MS), 1)).isNull().cast("double").alias("stayed_away"),
            F.log1p((at - last) / HOUR_MS).alias("away"), before(1).alias("last_day"), before(3).alias("last_three_days"),
            before(7).alias("last_week"),
            F.bit_count(F.coalesce(F.bit_or(F.when((time < at) & (time >= at - AWAY_DAYS * DAY_MS), F.call_function("shiftleft", F.lit(1), day))),
                                   F.lit(0))).cast("double").alias("active_days"),
            F.log1p(F.least((at - F.min(time)) / DAY_MS, F.lit(float(AWAY_DAYS)))).alias("known_for"))

    players = events.where(F.col("user_id").isNotNull() & (F.col("user_id") != "anonymous") & time.isNotNull())
    rows = players.groupBy("user_id").agg(F.array(*[described(at) for at in times]).alias("_all"))
    return rows.select("user_id", F.inline("_all")).where(F.col("last_seen") >= F.col("at") - RECENT_DAYS * DAY_MS)


def fit(labelled: DataFrame, path: str) -> PipelineModel | None:
    """A logistic regression, saved in ``path``; none if the players are too few to show both outcomes.

    The saved model is returned: a newly trained one refers to its session, which can't be sent to
    executors once any query of the session was observed."""
    if labelled.select("stayed_away").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
             LogisticRegression(featuresCol="scaled", labelCol="stayed_away", regParam=0.001)]
    Pipeline(stages=steps).fit(labelled).write().overwrite().save(path)
    return PipelineModel.load(path)


def scored(model: PipelineModel | None, players: DataFrame, labelled: DataFrame) -> DataFrame:
    """``players`` with ``churn_probability``. Without a model it is the share of the ``labelled``
    ones who stayed away, drawn towards one half where they are few."""
    if model is None:
        stayed, n = labelled.agg(F.coalesce(F.sum("stayed_away"), F.lit(0.0)), F.count(F.lit(1))).first()
        return players.withColumn("churn_probability", F.lit((stayed + 1) / (n + 2)))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(players).withColumn("churn_probability", F.round(chance, 6)).select(*players.columns, "churn_probability")


def quality(judged: DataFrame) -> DataFrame:
    """One row: players, the share who stayed away, the mean probability, and in what share of pairs of one
    who stayed away and one who returned the first has the higher probability (ties count half)."""
    levels = judged.groupBy(F.round("churn_probability", 3).alias("_level")).agg(  # at most 1,001 rows
        F.sum("stayed_away").alias("stayed"), F.sum(1 - F.col("stayed_away")).alias("returned"))
    below = F.expr("sum(returned) OVER (ORDER BY _level) - returned / 2")
    pairs = levels.withColumn("_won", F.col("stayed") * below).agg(
        F.try_divide(F.sum("_won"), F.sum("stayed") * F.sum("returned")).alias("ranked_right"))
    return judged.agg(F.count(F.lit(1)).alias("players"), F.avg("stayed_away").alias("stayed_away"),
                      F.avg("churn_probability").alias("mean_probability")).crossJoin(pairs)  # one row each
