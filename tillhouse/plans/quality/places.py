"""Standardize delivery places against the geography dimension so their lines are included in the regional KPIs.

Matching uses blocking to avoid a cross join. Both sides generate signatures (blocking keys), such as "all fields
except state" or "city with one character deleted", and are equi-joined with one dimension row per signature.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe, join_aggregate
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.repeats import keep_first
from tillhouse.plans.model.dimensions import select_dimension_columns
from tillhouse.schemas import GEO, STAGING
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import open_tables

PLACE_NAME_FIELDS = tuple(field for field in GEO.natural_key if field != "postal_code")
TYPO_FIELDS = ("city", "state")
# Single-character fuzzy matching is unreliable for names shorter than this.
MIN_TYPO_NAME_LENGTH = 5

# Match types in descending order of confidence.
MATCH_TYPES = ("exact", "respelled", "completed", "postal_code_added", "typo_corrected")

# Translation table from accented Latin letters to their ASCII base letters.
_ACCENTED = "".join(
    chr(code)
    for code in range(0xC0, 0x250)
    if unicodedata.normalize("NFD", chr(code))[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def match_places(
    places: DataFrame, dim_geo: DataFrame, min_typo_length: int = MIN_TYPO_NAME_LENGTH
) -> DataFrame:
    """Match distinct places to the dimension, adding ``geo_key``, ``repaired`` fields and a status (``repair``).

    Only the highest-confidence match type is used. If it matches several members, the place is ``ambiguous``:
    it gets no key, but takes the names that all candidates share. An unmatched place is left unchanged and
    marked ``new_place`` for the next merge if it is complete, or ``unresolved`` otherwise.
    """
    reference = select_dimension_columns(dim_geo, GEO, GEO.key).dropna(
        subset=PLACE_NAME_FIELDS
    )
    reference = reference.groupBy(*GEO.natural_key).agg(F.min(GEO.key).alias(GEO.key))
    lookup_columns = (GEO.key, *GEO.natural_key)

    def min_max_aggregates(min_template: str, max_template: str) -> list[Column]:
        return [
            *(
                F.min(min_template.format(name)).alias(f"low_{name}")
                for name in lookup_columns
            ),
            *(
                F.max(max_template.format(name)).alias(f"high_{name}")
                for name in lookup_columns
            ),
        ]

    candidates = _lookup_by_signature(
        places, reference, min_max_aggregates("{}", "{}"), min_typo_length
    )
    by_match_type = candidates.groupBy(*GEO.natural_key, "match").agg(
        *min_max_aggregates("low_{}", "high_{}")
    )
    matched = join_null_safe(
        places, keep_first(by_match_type, GEO.natural_key, ["match"]), GEO.natural_key
    )

    def unique_value(name: str) -> Column:
        return F.when(
            F.col(f"low_{name}") == F.col(f"high_{name}"), F.col(f"low_{name}")
        )

    is_unique = unique_value(GEO.key).isNotNull()
    repaired = {
        name: F.coalesce(unique_value(name), name) for name in PLACE_NAME_FIELDS
    }
    repaired["postal_code"] = F.when(is_unique, F.col("low_postal_code")).otherwise(
        F.col("postal_code")
    )
    repair_status = (
        F.when(is_unique, F.get(F.lit(list(MATCH_TYPES)), "match"))
        .when(F.isnotnull("match"), "ambiguous")
        .when(F.concat(*PLACE_NAME_FIELDS).isNotNull(), "new_place")
        .otherwise("unresolved")
    )
    return matched.select(
        *GEO.natural_key,
        unique_value(GEO.key).alias(GEO.key),
        F.struct(*(repaired[name].alias(name) for name in GEO.natural_key)).alias(
            "repaired"
        ),
        repair_status.alias("repair"),
    )


def match_new_places(
    unmatched: DataFrame, min_typo_length: int = MIN_TYPO_NAME_LENGTH
) -> DataFrame:
    """Match places against each other with ``match_places``. The input must include a ``lines`` count per place.

    A complete spelling is canonical unless it matches a more frequent one. Ties go to the longer postal code,
    then to lower case. Places repaired this way have no ``geo_key`` yet.
    """
    priority = F.struct("lines", F.length("postal_code"), *GEO.natural_key)
    complete = unmatched.dropna(subset=PLACE_NAME_FIELDS)
    candidates = _lookup_by_signature(
        complete, complete, [F.max(priority).alias("best")], min_typo_length
    )
    canonical = (
        candidates.groupBy(*GEO.natural_key)
        .agg(F.every(priority >= F.col("best")).alias("is_best"))
        .filter("is_best")
    )
    matched = match_places(
        unmatched.drop("lines"),
        number_rows(canonical, GEO.natural_key, GEO.key),
        min_typo_length,
    )
    return matched.withColumn(GEO.key, F.lit(None).cast("bigint")).replace(
        "exact", "new_place", "repair"
    )


def repair_places(
    staging: DataFrame, dim_geo: DataFrame, min_typo_length: int = MIN_TYPO_NAME_LENGTH
) -> DataFrame:
    """Return the lines with repaired places, plus ``geo_key`` and ``repair``. Each distinct place is matched once.

    Places missing from the dimension are matched against each other so the next merge does not insert duplicates.
    Typos are corrected in names of at least ``min_typo_length`` characters.
    """
    places = (
        select_dimension_columns(staging, GEO)
        .groupBy(*GEO.natural_key)
        .agg(F.count("*").alias("lines"))
    )
    places = materialize(places, "places")
    dim_matches = match_places(places.drop("lines"), dim_geo, min_typo_length)
    matches = materialize(
        dim_matches.filter(~F.col("repair").isin("new_place", "unresolved")),
        "place-matches",
    )
    unmatched = materialize(
        join_null_safe(places, matches, GEO.natural_key, "left_anti"),
        "unmatched-places",
    )
    matches = matches.union(
        materialize(match_new_places(unmatched, min_typo_length), "new-place-matches")
    )
    other_columns = [
        column for column in staging.columns if column not in GEO.natural_key
    ]
    lines = join_null_safe(
        select_dimension_columns(staging, GEO, *other_columns), matches, GEO.natural_key
    )
    repaired = lines.withColumns(
        {name: F.col(f"repaired.{name}") for name in GEO.natural_key}
    )
    return repaired.select(*staging.columns, GEO.key, "repair")


def _lookup_by_signature(
    places: DataFrame,
    reference: DataFrame,
    aggregates: list[Column],
    min_typo_length: int,
) -> DataFrame:
    """Return one row per place and matching signature, with aggregates over the matching reference places."""
    index = (
        _explode_signatures(reference, _reference_signatures(min_typo_length))
        .groupBy("match", "signature")
        .agg(*aggregates)
    )
    place_signatures = _explode_signatures(places, _input_signatures(min_typo_length))
    return join_aggregate(place_signatures, index, ["match", "signature"], "inner")


def _explode_signatures(
    places: DataFrame, signatures_by_type: dict[str, Column]
) -> DataFrame:
    """Explode to one row per place and signature, ignoring case, accents, punctuation and postal code leading zeros."""
    normalized = {
        name: F.regexp_replace(
            F.translate(F.lower(name), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]", ""
        )
        for name in GEO.natural_key
    }
    normalized["postal_code"] = F.ltrim(normalized["postal_code"], F.lit("0"))
    places = places.withColumns(
        {
            f"folded_{name}": F.nullif(text, F.lit(""))
            for name, text in normalized.items()
        }
    )
    exploded = F.posexplode(
        F.array(*(signatures_by_type[match] for match in MATCH_TYPES))
    ).alias("match", "signatures")
    return places.select("*", exploded).withColumn("signature", F.explode("signatures"))


def _signature(**overrides: Column) -> Column:
    return F.array(*(overrides.get(name, f"folded_{name}") for name in GEO.natural_key))


def _reference_signatures(min_typo_length: int) -> dict[str, Column]:
    """Build a dimension member's signatures, including every partial key that retains its city or postal code."""

    def signature_without(*names: str) -> Column:
        return _signature(**dict.fromkeys(names, F.lit(None)))

    subsets = [
        subset
        for size in range(len(PLACE_NAME_FIELDS) + 1)
        for subset in combinations(PLACE_NAME_FIELDS, size)
    ]
    return {
        **_shared_signatures(min_typo_length),
        "completed": F.array(
            *(signature_without(*subset) for subset in subsets if subset)
        ),
        "postal_code_added": F.array(
            *(
                signature_without("postal_code", *subset)
                for subset in subsets
                if "city" not in subset
            )
        ),
    }


def _input_signatures(min_typo_length: int) -> dict[str, Column]:
    partial_signatures = F.when(
        F.coalesce("folded_city", "folded_postal_code").isNotNull(),
        F.array(_signature()),
    )
    return {
        **_shared_signatures(min_typo_length),
        "completed": partial_signatures,
        "postal_code_added": partial_signatures,
    }


def _shared_signatures(min_typo_length: int) -> dict[str, Column]:
    return {
        "exact": F.array(F.array(*GEO.natural_key)),
        "respelled": F.array(_signature()),
        "typo_corrected": F.concat(
            *(_typo_signatures(field, min_typo_length) for field in TYPO_FIELDS)
        ),
    }


def _typo_signatures(field: str, min_typo_length: int) -> Column:
    """Build symmetric-delete signatures to match names one substitution, insertion, deletion or transposition apart."""
    name = F.col(f"folded_{field}")

    def deletion_signature(position: Column) -> Column:
        shortened = F.overlay(name, F.lit(""), position, F.lit(1))
        return _signature(**{field: F.xxhash64(shortened).cast("string")})

    variants = F.transform(F.sequence(F.lit(1), F.length(name) + 1), deletion_signature)
    return F.when(F.length(name) >= min_typo_length, variants).otherwise(F.array())


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired place, dimension key and repair status for each staging line."""
    tables = open_tables(spark, data_dir)
    return repair_places(tables[STAGING], tables[GEO.table]).select(
        "row_id", *GEO.natural_key, GEO.key, "repair"
    )
