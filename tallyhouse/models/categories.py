"""Product category prediction for cross-checking the material master."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.operators.joins import join_on, join_salted
from tallyhouse.operators.ranking import first_per_group, ranking_order
from tallyhouse.plans.lines import MATERIAL_MASTER, clean_master_rows
from tallyhouse.sources.scratch import materialize

_INPUT_COLUMNS = ("material_description", "brand")
_ENTRY_KEY = ["material_id", "wording"]


def _extract_features() -> Column:
    """Build an array of the description's words, the brand, and an empty-string bias feature for all materials."""
    description = lower(coalesce("material_description", lit("")))
    words = regexp_extract_all(description, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_compact(
        array_union(words, array(concat(lit("brand: "), "brand"), lit("")))
    )


def predict_product_category(materials: DataFrame) -> DataFrame:
    """Predict a category for each distinct master row from its description and brand.

    Each feature votes for the categories of the other materials that share it, weighted by how strongly they
    agree. Counts are leave-one-out by material id, so a mislabelled row cannot reinforce its own label.
    """
    cleaned = clean_master_rows(materials, MATERIAL_MASTER).select(
        "material_id", *_INPUT_COLUMNS, "product_category"
    )
    entries = materialize(
        cleaned.distinct().withColumn("wording", fingerprint(_INPUT_COLUMNS))
    )
    features = entries.select(
        *_ENTRY_KEY, "product_category", explode(_extract_features()).alias("clue")
    )

    own_labels = materialize(
        features.groupBy("material_id", "clue").agg(
            collect_set("product_category").alias("own")
        )
    )
    category_counts = (
        own_labels.select("clue", explode("own").alias("predicted_category"))
        .groupBy("clue", "predicted_category")
        .agg(count("*").alias("agreeing"))
        .withColumn("all", F.sum("agreeing").over(Window.partitionBy("clue")))
    )
    support = col("agreeing") - array_contains("own", col("predicted_category")).cast(
        "int"
    )
    # Smooth the denominator by one so that a feature seen only once or twice does not get full confidence.
    confidence = support / (col("all") - size("own") + 1)
    entry_features = join_on(
        features.select(*_ENTRY_KEY, "clue").distinct(),
        own_labels,
        ["material_id", "clue"],
    )
    scores = (
        join_salted(
            materialize(entry_features),
            category_counts,
            ["clue"],
            "inner",
            struct(*_ENTRY_KEY),
        )
        .filter(support > 0)
        .groupBy(*_ENTRY_KEY, "predicted_category")
        .agg(F.sum(confidence * confidence).alias("score"))
    )
    predictions = first_per_group(
        scores, _ENTRY_KEY, ranking_order("score", "predicted_category")
    )
    return join_on(entries, predictions, _ENTRY_KEY, "left").drop("wording", "score")
