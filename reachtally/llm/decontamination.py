"""Detection of benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachtally.llm.positional_index import PositionalIndex, tokenize_words
from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise


def benchmark_overlap(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Compute the word overlap between each indexed document and the benchmark items.

    `benchmark` has `item_id` and `text`. Each n-gram of `window` words in an item is searched for,
    or the whole item if it is shorter. `slop` allows near matches as in `PositionalIndex.search`.

    Returns `doc_id`, `n_words`, the number of words covered by any match as `n_hit`, the merged
    `spans` of those words, and the sorted distinct ids of the matching `items`. Documents without
    a match get 0 and empty arrays. An item with no words matches nothing, an item with a null id
    matches words but is omitted from `items`, and duplicate items count once.
    """
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    slices = F.transform(starts, lambda start: F.slice("words", start, window))
    ngrams = items.select("item_id", F.explode(slices).alias("words"))
    # Materialize the nondeterministic ids before use so that task retries cannot change them.
    phrases = ngrams.select("words").distinct()
    phrases = materialise(
        phrases.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = index.search(phrases, slop)

    phrase_items = (
        lookup_join(ngrams, phrases, ["words"])
        .select("phrase_id", "item_id")
        .distinct()
    )
    item_matches = (
        matches.select("doc_id", "phrase_id").distinct().join(phrase_items, "phrase_id")
    )
    items_by_doc = item_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return (
        index.lengths()
        .join(_merge_match_spans(matches), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("items", F.array()).alias("items"),
        )
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `spans` covering `n_hit` words."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
