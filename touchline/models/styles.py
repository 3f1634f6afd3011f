"""Cluster teams by goals scored and conceded at home and away."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.models.profiles import MIN_PLAYED
from touchline.operators.results import team_results

NUM_STYLE_CLUSTERS = 6

_TEAMS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def cluster_team_styles(
    clean_matches: DataFrame, num_clusters: int = NUM_STYLE_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return four goal averages and a k-means cluster per team with enough home and away matches."""
    venues = {"home": F.col("is_home"), "away": ~F.col("is_home")}
    goal_means = {
        f"{venue}_{goals_col}": F.avg(F.when(is_at_venue, F.col(goals_col)))
        for venue, is_at_venue in venues.items()
        for goals_col in ("gf", "ga")
    }
    min_venue_matches = F.least(*map(F.count_if, venues.values()))
    teams = materialize(
        team_results(clean_matches)
        .groupBy("team")
        .agg(
            min_venue_matches.alias("fewest"),
            *(mean.alias(name) for name, mean in goal_means.items()),
        )
        .filter(F.col("fewest") >= MIN_PLAYED)
        .drop("fewest")
    )
    num_teams = teams.count()
    if num_teams == 0:
        return teams.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.array(*goal_means))
    # Centroid initialization depends on row order, so partition and sort deterministically.
    num_partitions = max(_MIN_PARTITIONS, math.ceil(num_teams / _TEAMS_PER_PARTITION))
    sorted_teams = teams.repartition(num_partitions, "team").sortWithinPartitions(
        "team"
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        maxIter=50,
        tol=5e-3,
        predictionCol="cluster",
    )
    model = kmeans.fit(sorted_teams.withColumn("features", features))
    return model.transform(teams.withColumn("features", features)).drop("features")
