"""A positional inverted index with phrase and proximity search, using only Spark built-ins.

The index is partitioned by document: each file holds the postings for a subset of documents, sorted
by term. Building it needs no shuffle, and a frequent term's posting list is spread over all files.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.llm.ids import filter_valid_ids, thinned_to
from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise, resolve_output_dir

_POSTINGS_SCHEMA = "term long, doc_id long, position int"
# Ids mostly ascend within a posting list, so configure Parquet to delta-encode them.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#doc_id": "false",
}
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = ""
_CANDIDATE_KEY = ("phrase_id", "n_terms", "doc_id", "origin")


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of digits, ASCII letters and non-ASCII characters, lowercasing A-Z."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose `postings` hold `term` (64-bit word hash), `doc_id` and `position`."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index `text` and write it to the new directory `path`, or under the shared directory.

        A null text has no words. Rows with a duplicate id are merged into one document with
        overlapping positions.
        """
        path = resolve_output_dir(docs.sparkSession, path)
        words = F.concat(tokenize_words("text"), F.array(F.lit(_END_TOKEN)))
        tokens = filter_valid_ids(docs).select(
            "doc_id", F.posexplode(words).alias("position", "word")
        )
        postings = tokens.select(F.xxhash64("word").alias("term"), "doc_id", "position")
        postings.sortWithinPartitions("term").write.options(**_PARQUET_OPTIONS).parquet(
            path
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return each indexed `doc_id` with its word count as `n_words`."""
        end_markers = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_TOKEN))
        )
        return end_markers.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as `words` with a unique `phrase_id`.

        Candidate start positions are the postings of the rarest word minus its offset in the
        phrase. They are intersected with the postings of the next rarest word, and only the
        remaining candidates are joined to the common words. Each word may be up to `slop` positions
        from where the rarest word implies; with nonzero slop, repeated words in a phrase may match
        the same word in the document.

        Returns `phrase_id`, `doc_id`, the word span from `start` to `end` (exclusive), and
        `distance`, the sum of the words' displacements (0 for an exact match). An empty phrase has
        no matches.
        """
        if slop < 0:
            raise ValueError("the slop cannot be negative")
        terms = materialise(self._by_rarity(phrases))
        rarest_terms = terms.filter(F.col("rarity") == 1)
        matches = materialise(
            self._narrowed(rarest_terms.select("term"))
            .join(rarest_terms, "term")
            .withColumn("origin", F.col("position") - F.col("offset"))
            .select(
                *_CANDIDATE_KEY,
                F.col("position").alias("start"),
                (F.col("position") + 1).alias("end"),
                F.lit(0).cast("long").alias("distance"),
            )
        )
        matches = materialise(self._intersect(matches, terms, 2, F.lit(2), slop))
        matches = materialise(
            self._intersect(matches, terms, 3, F.col("n_terms"), slop)
        )
        return matches.select("phrase_id", "doc_id", "start", "end", "distance")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase `term` with its `offset` and its `rarity` rank (1 is the rarest)."""
        exploded_words = F.posexplode("words").alias("offset", "word")
        tokens = phrases.select(
            "phrase_id", F.size("words").alias("n_terms"), exploded_words
        )
        terms = tokens.withColumn("term", F.xxhash64("word")).drop("word")
        term_counts = self._narrowed(terms.select("term")).groupBy("term").count()
        by_count = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        with_counts = lookup_join(terms, term_counts, ["term"], "left")
        return with_counts.withColumn("rarity", F.row_number().over(by_count)).drop(
            "count"
        )

    def _narrowed(self, *key_dfs: DataFrame) -> DataFrame:
        """Prefilter the postings to approximately the keys in `key_dfs`, before any shuffle."""
        return reduce(thinned_to, key_dfs, self.postings)

    def _intersect(
        self,
        matches: DataFrame,
        terms: DataFrame,
        min_rank: int,
        max_rank: Column,
        slop: int,
    ) -> DataFrame:
        """Keep the `matches` whose terms of rarity `min_rank` to `max_rank` match within `slop`."""
        complete = matches.filter(F.col("n_terms") < min_rank)
        pending = matches.filter(F.col("n_terms") >= min_rank)
        probe_terms = terms.filter(F.col("rarity").between(min_rank, max_rank)).drop(
            "n_terms", "rarity"
        )
        probes = (
            pending.join(probe_terms, "phrase_id")
            .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
            .withColumn("position", F.col("origin") + F.col("offset") + F.col("shift"))
        )
        postings = self._narrowed(probe_terms.select("term"), pending.select("doc_id"))
        nearest_hits = (
            probes.join(postings, ["doc_id", "position", "term"], "left_semi")
            .repartition(*_CANDIDATE_KEY)
            .groupBy(*matches.columns, "offset")
            .agg(
                F.min(F.struct(F.abs("shift").alias("shift"), "position")).alias("word")
            )
        )
        spans = nearest_hits.groupBy(*_CANDIDATE_KEY).agg(
            F.min(F.least("start", "word.position")).alias("start"),
            F.max(F.greatest("end", F.col("word.position") + 1)).alias("end"),
            (F.min("distance") + F.sum("word.shift")).alias("distance"),
            F.count("*").alias("in_place"),
        )
        return (
            spans.filter(F.col("in_place") == max_rank - min_rank + 1)
            .drop("in_place")
            .union(complete)
        )
