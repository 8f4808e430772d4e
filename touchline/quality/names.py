"""Name variant detection and entity resolution for teams and players."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import parse_iso_date
from touchline.functions.text import NO_GIVEN_NAME, folded, strip
from touchline.models.sides import own, unpivot_sides
from touchline.models.staging import conform_matches
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup
from touchline.operators.spelling import (
    explode_edit_keys,
    filter_fuzzy_match_candidates,
)
from touchline.operators.versions import get_latest_records
from touchline.sources.scratch import materialize

# Sentinel value that the source uses for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def build_team_name_history(matches: DataFrame) -> DataFrame:
    """Return each team id's names with their date ranges, flagging the most frequent name."""
    name_stats = materialize(
        unpivot_sides(conform_matches(matches), named_by="team_name")
        .groupBy(own("team_id").alias("team_id"), "team_name")
        .agg(
            F.count("*").alias("appearances"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .filter("team_id IS NOT NULL AND team_name IS NOT NULL")
    )
    most_frequent_name = F.min(F.struct(-F.col("appearances"), "team_name"))[
        "team_name"
    ]
    main_names = name_stats.groupBy("team_id").agg(
        most_frequent_name.alias("main_name")
    )
    is_main = (F.col("team_name") == F.col("main_name")).alias("is_main")
    return lookup(name_stats, main_names, "team_id").select(
        *name_stats.columns, is_main
    )


def suggest_team_names(matches: DataFrame, min_frequency_ratio: int = 5) -> DataFrame:
    """Suggest a correction for each rare team name from much more frequent names within one edit.

    Case, padding and Unicode form do not count as edits. Only the most frequent name per blocking
    key can be the best suggestion, so names are compared with it rather than pairwise. Names that
    share neither half with another name are filtered out before edit keys are generated.
    """
    appearances = F.col("appearances")
    name_counts = materialize(
        matches.select(
            F.explode(F.array("home_team_name", "away_team_name")).alias("team_name")
        )
        .dropna()
        .groupBy("team_name")
        .agg(F.count("*").alias("appearances"))
        .withColumn("plain", F.trim(folded(F.col("team_name"))))
    )
    exact_keys = name_counts.withColumns(
        {"edit_key": F.col("plain"), "edits": F.lit(0)}
    )
    candidates = materialize(filter_fuzzy_match_candidates(name_counts, [], "plain"))
    fuzzy_keys = explode_edit_keys(candidates, "plain").withColumn("edits", F.lit(1))
    keyed_names = exact_keys.unionByName(fuzzy_keys).drop("plain")

    suggestion = F.struct(
        "edits", (-appearances).alias("rarity"), F.col("team_name").alias("name")
    )
    frequent_names = keyed_names.filter(appearances >= min_frequency_ratio).groupBy(
        "edit_key", "edits"
    )
    # Force a sort-merge join: Spark's size estimate ignores the key fan-out and would over-broadcast.
    suggestions = frequent_names.agg(F.min(suggestion).alias("offer")).hint("merge")
    best_suggestion = F.min("offer")
    return (
        lookup(keyed_names, suggestions, ["edit_key", "edits"])
        .filter(-F.col("offer.rarity") >= min_frequency_ratio * appearances)
        .groupBy("team_name", "appearances")
        .agg(
            best_suggestion["name"].alias("suggested_name"),
            (-best_suggestion["rarity"]).alias("suggested_appearances"),
            best_suggestion["edits"].cast("long").alias("edits"),
        )
    )


def resolve_player_identities(players: DataFrame) -> DataFrame:
    """Map each player id to the person's lowest id and their number of ids (`registrations`).

    Two ids are linked if they share a valid, non-placeholder birth date and a given name, and their
    family names are at most one edit apart. Each connected component is treated as one person.
    """
    given_name = strip(folded(F.coalesce("given_name", F.lit(""))))
    birth_date = F.when(
        F.col("birth_date") != PLACEHOLDER_BIRTH_DATE, parse_iso_date("birth_date")
    )
    normalized = materialize(
        get_latest_records(players, ["player_id"])
        .select(
            "player_id",
            birth_date.alias("born"),
            given_name.alias("given"),
            strip(folded(F.col("family_name"))).alias("family"),
        )
        .replace(NO_GIVEN_NAME, "", subset="given")
    )
    candidates = materialize(
        filter_fuzzy_match_candidates(normalized.dropna(), ["born", "given"], "family")
    )

    # Link each id to the lowest id with the same spelling, and that id to the lowest within one edit.
    identity_cols = ["born", "given", "family"]
    spellings = candidates.groupBy(*identity_cols).agg(
        F.min("player_id").alias("first_id")
    )
    exact_edges = lookup(candidates, spellings, identity_cols).select(
        "player_id", "first_id"
    )
    # Spellings that share a key differ by one letter, so the alphabet size bounds each partition.
    min_similar_id = F.min("first_id").over(
        Window.partitionBy("edit_key", "born", "given")
    )
    fuzzy_edges = explode_edit_keys(spellings, "family").select(
        "first_id", min_similar_id
    )
    components = connected_components(
        normalized.select("player_id"), exact_edges.union(fuzzy_edges)
    )
    return components.toDF("player_id", "person_id", "registrations")
