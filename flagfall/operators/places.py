"""Resolve user-entered place names to zones.

A place matches every zone whose name contains it, ignoring case. To avoid a cross join of questions
and zones, zone names are indexed by all their substrings of up to ``KEY_LENGTH`` characters. A name
that contains a place also contains its prefix, so a single equi-join on the prefix finds all candidate
zones without false negatives. The candidates are then filtered on the full place name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    levenshtein,
    lit,
    lower,
    sort_array,
    struct,
    substring,
    trim,
)

from flagfall.operators.relational import broadcast_if_small
from flagfall.operators.requests import (
    DEFAULT_PASSENGERS,
    MAX_PASSENGERS,
    REQUEST_FIELDS,
    first_error_sql,
)
from flagfall.operators.routes import MAX_ZONE_ID
from flagfall.operators.zones import count_pickups_by_zone
from flagfall.schemas import DROPOFF_ZONE, PICKUP_ZONE
from flagfall.sources.scratch import materialize_lookup

KEY_LENGTH = 6

# Maximum Levenshtein distance between a misspelled place and a zone name.
MAX_EDIT_DISTANCE = 2


def _build_name_index(
    zones: DataFrame, preference: Column, short_names: int = 0
) -> DataFrame:
    """Build an inverted index from name substring (``piece``) to zones, sorted by ascending ``preference`` and ID.

    Names of up to ``short_names`` characters are also indexed under the empty string.
    """
    zone = struct(
        preference.alias("preference"),
        "locationid",
        "zone_name",
        "borough",
        "folded_name",
    )
    substrings = (
        zones.withColumn("folded_name", lower("zone_name"))
        .filter(col("folded_name") != "")
        .withColumn("start", expr("explode(sequence(1, length(folded_name)))"))
        .withColumn(
            "size",
            expr(
                f"explode(sequence(int(length(folded_name) > {short_names}), {KEY_LENGTH}))"
            ),
        )
        .select(
            expr("substring(folded_name, start, size) AS piece"), zone.alias("zone")
        )
    )
    return materialize_lookup(
        substrings.groupBy("piece").agg(
            sort_array(collect_set("zone")).alias("candidates")
        )
    )


def _with_zone_matches(df: DataFrame, place_col: str, index: DataFrame) -> DataFrame:
    """Add ``matches``, the array of zones that match ``place_col``; null or empty if there are none."""
    return (
        df.withColumn("wanted", lower(trim(place_col)))
        .join(
            broadcast_if_small(index),
            substring("wanted", 1, KEY_LENGTH) == col("piece"),
            "left",
        )
        .withColumn(
            "matches",
            F.filter(
                "candidates", lambda zone: zone["folded_name"].contains(col("wanted"))
            ),
        )
        .drop("wanted", "piece", "candidates")
    )


def _unpivot_places(questions: DataFrame) -> DataFrame:
    return questions.selectExpr(
        "question_id", "stack(2, 'from', from_place, 'to', to_place) AS (side, place)"
    )


def resolve_places(questions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per question, side and matching zone. An unmatched side gets one row with ``match_no`` 0."""
    return (
        _with_zone_matches(
            _unpivot_places(questions),
            "place",
            _build_name_index(zones, preference=lit(0)),
        )
        .withColumn("match_count", expr("coalesce(array_size(matches), 0)"))
        .selectExpr(
            "question_id",
            "side",
            "match_count",
            "posexplode_outer(matches) AS (position, zone)",
        )
        .selectExpr(
            "question_id",
            "side",
            "coalesce(position + 1, 0) AS match_no",
            "match_count",
            "zone.locationid",
            "zone.zone_name",
            "zone.borough",
        )
    )


def suggest_corrections(questions: DataFrame, zones: DataFrame) -> DataFrame:
    """For each unmatched place, return all zones whose name is within ``MAX_EDIT_DISTANCE`` edits.

    Each place is split into ``MAX_EDIT_DISTANCE + 1`` segments, so at least one appears unchanged in
    the zone name. Looking up every segment therefore finds all candidates. A place too short to split
    yields empty segments, which match all sufficiently short names. Blank places are ignored.
    """
    index = _build_name_index(
        zones, preference=lit(0), short_names=2 * MAX_EDIT_DISTANCE
    )
    num_segments = MAX_EDIT_DISTANCE + 1
    place_counts = (
        _unpivot_places(questions)
        .groupBy(lower(trim("place")).alias("place"))
        .agg(count("*").alias("mentions"))
    )
    unmatched = _with_zone_matches(
        place_counts.filter("place <> ''"), "place", index
    ).filter("coalesce(array_size(matches), 0) = 0")
    length_sql = f"int(length(place) / {num_segments})"
    segments = [
        expr(
            f"substring(place, 1 + {i} * {length_sql}, least({length_sql}, {KEY_LENGTH}))"
        )
        for i in range(num_segments)
    ]
    fuzzy_matches = F.filter(
        "candidates",
        lambda zone: levenshtein("place", zone["folded_name"], MAX_EDIT_DISTANCE) >= 0,
    )
    return (
        unmatched.withColumn("piece", explode(array(*segments)))
        .join(broadcast_if_small(index), "piece")
        .select("place", "mentions", inline(fuzzy_matches))
        .select(
            "place",
            "mentions",
            "locationid",
            "zone_name",
            levenshtein("place", "folded_name").alias("edits"),
        )
        .distinct()
    )


def convert_questions_to_requests(
    questions: DataFrame, zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Convert questions to validated quote requests, resolving each place to the matching zone with the most pickups."""
    valid_zones = zones.filter(col("locationid").between(1, MAX_ZONE_ID))
    zones_with_pickups = valid_zones.join(
        count_pickups_by_zone(trips), "locationid", "left"
    )
    index = _build_name_index(
        zones_with_pickups, preference=-coalesce("pickups", lit(0))
    )
    resolved = questions.fillna({"passenger_count": DEFAULT_PASSENGERS})
    for place_col, zone_col in (
        ("from_place", PICKUP_ZONE),
        ("to_place", DROPOFF_ZONE),
    ):
        resolved = _with_zone_matches(resolved, place_col, index).withColumn(
            zone_col, get("matches", 0)["locationid"]
        )
    checks = {
        "unknown_from_place": f"{PICKUP_ZONE} IS NOT NULL",
        "unknown_to_place": f"{DROPOFF_ZONE} IS NOT NULL",
        "missing_pickup_datetime": "pickup_datetime IS NOT NULL",
        "bad_passenger_count": f"passenger_count BETWEEN 1 AND {MAX_PASSENGERS}",
    }
    return resolved.selectExpr(
        "question_id", f"{first_error_sql(checks)} AS error_code", *REQUEST_FIELDS
    )
