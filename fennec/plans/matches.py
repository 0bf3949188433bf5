"""Match results: loading the result files of all batches, and league tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.functions.numbers import all_digits
from fennec.plans.files import relative_path
from fennec.sources.readers import read_lines

RESULT_SCHEMA = (
    "path string, match_id bigint, season string, round int, home string, away string, "
    "home_goals int, away_goals int, match_date date"
)
FIELDS = 8


def _day_month_year(c: Column) -> Column:
    """``6/4/2021`` is the sixth of April; NULL if it is no real date."""
    part = F.split(c, "/")
    text = F.concat_ws("-", F.get(part, 2), F.lpad(F.get(part, 1), 2, "0"), F.lpad(F.get(part, 0), 2, "0"))
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), text.try_cast("date"))


def load_match_results(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Load every ``.txt`` file at any depth below a batch's ``matches`` folder.

    Lines of eight fields separated by ``::`` become typed records; empty lines
    are skipped.  Records and the other lines, with their text in ``value``, are
    written in one pass to ``dst``, replacing earlier output.  Returns the
    records read back."""
    lines = read_lines(spark, f"{root.rstrip('/')}/landing/*/matches", recursive=True, names="*.txt", with_path="file_path")
    lines = lines.where("value != ''").select(relative_path("file_path", root).alias("path"), "value")
    fields = F.split("value", "::", -1)
    text = [F.nullif(F.get(fields, F.lit(i)), F.lit("")) for i in range(FIELDS)]
    complete = F.size(fields) == FIELDS
    typed = {
        "match_id": all_digits(text[0], "bigint"), "season": text[1], "round": all_digits(text[2]), "home": text[3], "away": text[4],
        "home_goals": all_digits(text[5]), "away_goals": all_digits(text[6]), "match_date": _day_month_year(text[7]),
    }
    rows = lines.select(
        "path", *[F.when(complete, c).alias(name) for name, c in typed.items()],
        F.when(~complete, F.col("value")).alias("value"), F.when(complete, "loaded").otherwise("rejected").alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(dst)
    stored = spark.read.schema(f"{RESULT_SCHEMA}, value string, outcome string").parquet(dst)
    return stored.where("outcome = 'loaded'").drop("value", "outcome")


def season_standings(results: DataFrame) -> DataFrame:
    """League table per season: 3 points for a win, 1 for a draw.  Teams rank by
    points, goal difference and goals scored; equal teams share a position.
    Results that lack a team, the season or the score are left out."""
    played = results.dropna(subset=["season", "home", "away", "home_goals", "away_goals"])

    def side(team: str, scored: str, conceded: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded"))

    sides = F.array(side("home", "home_goals", "away_goals"), side("away", "away_goals", "home_goals"))
    teams = played.select("season", F.explode(sides).alias("s")).select("season", "s.*").groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    ).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return teams.withColumn("position", F.rank().over(order))
