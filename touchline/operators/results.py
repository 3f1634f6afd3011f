"""Matches seen from each team's side, and what a team's sequence of results says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.football import match_points, result_letter
from touchline.operators.keyed import top_per_key
from touchline.operators.ordered import with_prior_totals

FORM_MATCHES = 5

# Where each column of a side comes from, at home and away.
_SIDE_COLUMNS = {
    "team": ("home_team", "away_team"),
    "opponent": ("away_team", "home_team"),
    "gf": ("home_goals", "away_goals"),
    "ga": ("away_goals", "home_goals"),
}


def team_results(matches: DataFrame, *carried: str) -> DataFrame:
    """Two rows per match from one scan: is_home, team, opponent, gf, ga and pts."""
    is_home = F.col("is_home")
    sides = matches.withColumn("is_home", F.explode(F.lit([True, False]))).select(
        *carried,
        is_home,
        *(
            F.when(is_home, F.col(at_home)).otherwise(F.col(away)).alias(name)
            for name, (at_home, away) in _SIDE_COLUMNS.items()
        ),
    )
    return sides.withColumn("pts", match_points(F.col("gf"), F.col("ga")))


def compute_recent_form(contests: DataFrame, length: int = FORM_MATCHES) -> DataFrame:
    """Each team's last results as letters, oldest first, with their points and goals."""
    newest_first = [F.desc("match_date"), F.desc("match_id")]
    results = team_results(contests, "match_date", "match_id").drop(
        "opponent", "is_home"
    )
    latest = top_per_key(results, ["team"], newest_first, length, "age")
    letters = F.collect_list(
        F.struct("age", result_letter(F.col("pts")).alias("letter"))
    )
    return latest.groupBy("team").agg(
        F.max("age").alias("matches"),
        F.array_join(F.sort_array(letters, asc=False)["letter"], "").alias("form"),
        F.sum("pts").alias("points"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
        F.max("match_date").alias("last_played"),
    )


def compute_streaks(contests: DataFrame) -> DataFrame:
    """Each team's longest run of each kind, and its current run.

    The matches of one run have the same number of other results before them. So running counts
    name the runs, and the rest is aggregation: no team's history is ever held in one place.
    """
    result = F.col("result")
    results = team_results(contests, "match_date", "match_id").select(
        "team", "match_date", "match_id", result_letter(F.col("pts")).alias("result")
    )
    counted = with_prior_totals(
        results,
        ["team"],
        ["match_date", "match_id"],
        {letter: (result == letter).cast("int") for letter in "WDL"},
    )
    wins = F.col("W")
    draws = F.col("D")
    losses = F.col("L")
    earlier = wins + draws + losses
    alike = F.when(result == "W", wins).when(result == "D", draws).otherwise(losses)
    runs = counted.groupBy("team", "result", earlier - alike).agg(
        F.count("*").alias("length"),
        F.min(losses).alias("spell"),
        F.min(earlier).alias("start"),
    )

    def length_if(applies: Column) -> Column:
        return F.when(applies, F.col("length")).otherwise(0)

    # A spell is an unbeaten stretch together with the losing run that ends it.
    spells = runs.groupBy("team", "spell").agg(
        F.max(length_if(result == "W")).alias("winning"),
        F.sum(length_if(result != "L")).alias("unbeaten"),
        F.max(length_if(result == "L")).alias("losing"),
        F.max(F.struct("start", "result", "length")).alias("last"),
    )
    return spells.groupBy("team").agg(
        *(
            F.max(kind).alias(f"longest_{kind}")
            for kind in ("winning", "unbeaten", "losing")
        ),
        F.max("last")["result"].alias("current_result"),
        F.max("last")["length"].alias("current_length"),
    )


def head_to_head(contests: DataFrame) -> DataFrame:
    """Wins, draws and goals per pair of opponents, the lower name being `team_a`."""
    sides = team_results(contests, "match_date", "match_id")
    scored, conceded = F.col("gf"), F.col("ga")
    return (
        sides.filter(F.col("team") < F.col("opponent"))
        .groupBy(F.col("team").alias("team_a"), F.col("opponent").alias("team_b"))
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(scored > conceded).alias("a_wins"),
            F.count_if(scored == conceded).alias("draws"),
            F.count_if(scored < conceded).alias("b_wins"),
            F.sum(scored).alias("a_goals"),
            F.sum(conceded).alias("b_goals"),
            F.max_by("match_id", F.struct("match_date", "match_id")).alias(
                "last_match_id"
            ),
        )
    )
