"""Learn a value per term by message passing on the bipartite graph of posts and terms.

The values are stored in a DataFrame rather than in a single process's memory, so the vocabulary can be any size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, count, explode, size

from moodtide.functions.aggregates import total
from moodtide.functions.text import terms
from moodtide.scaling.joins import (
    ROW_ID,
    SkewAwareLookupJoin,
    find_broadcast_frequency_cutoff,
    with_row_id,
)
from moodtide.scaling.partitions import compute_partition_count
from moodtide.scaling.workspace import cached

_MAX_TASK_EDGES = 10_000_000


class TermGraph:
    """A graph with one edge per distinct (post, term) pair, partitioned and sorted by post.

    Each pass broadcast-joins the values of the most frequent terms, up to the broadcast limit. It then evaluates a
    window over each post and shuffles per-term partial sums. Only the edges of the remaining rare terms are shuffled
    to join with their values and then repartitioned by post.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        edges: DataFrame,
        n_tasks: int,
        frequency_cutoff: int | None,
    ):
        self.vocabulary = vocabulary
        self._edges = edges
        self._n_tasks = n_tasks
        self._rare_posts = frequency_cutoff
        self._rare_edges = SkewAwareLookupJoin(edges.filter("is_rare"), "term_id")

    @classmethod
    @contextmanager
    def of(
        cls, posts: DataFrame, text_column: str, carry: Sequence[str] = ()
    ) -> Iterator["TermGraph"]:
        """Build and cache the graph for a text column. ``vocabulary`` has ``term``, ``n_posts`` and ``term_id``."""
        indexed_df = with_row_id(
            posts.select(*carry, array_distinct(terms(col(text_column))).alias("term"))
        )
        post_terms = indexed_df.withColumn("n_terms", size("term")).withColumn(
            "term", explode("term")
        )
        vocabulary = with_row_id(
            post_terms.groupBy("term").agg(count("*").alias("n_posts")), "term_id"
        )
        frequency_cutoff = find_broadcast_frequency_cutoff(
            vocabulary.select("term_id", "n_posts"), "n_posts"
        )
        is_rare = (col("n_posts") <= (frequency_cutoff or 0)).alias("is_rare")
        edges = (
            SkewAwareLookupJoin(post_terms, "term")
            .join(vocabulary.select("term", "term_id", is_rare))
            .drop("term")
        )
        n_tasks = compute_partition_count(
            posts.sparkSession,
            vocabulary.agg(total("n_posts")).first()[0],
            _MAX_TASK_EDGES,
        )
        with cached(
            edges.repartition(n_tasks, ROW_ID).sortWithinPartitions(ROW_ID)
        ) as edges_by_post:
            yield cls(vocabulary, edges_by_post, n_tasks, frequency_cutoff)

    def exchange(
        self,
        state: DataFrame,
        column: str,
        post_agg: Column,
        messages: dict[str, Column],
    ) -> DataFrame:
        """Run one round of message passing, joining per-term message sums onto ``state`` (one row per ``term_id``).

        Each post evaluates the aggregate ``post_agg`` over its terms' ``column`` values. Message expressions can
        reference the result as ``post``, along with the post's ``n_terms`` and any ``carry`` columns.
        """
        edges = self._with_values(state, column).withColumn(
            "post", post_agg.over(Window.partitionBy(ROW_ID))
        )
        term_sums = edges.groupBy("term_id").agg(
            *[F.sum(message).alias(name) for name, message in messages.items()]
        )
        return state.join(term_sums, "term_id")

    def _with_values(self, state: DataFrame, column: str) -> DataFrame:
        """Join term values onto the edges. The union's inputs are co-partitioned, so merging them needs no shuffle."""
        is_rare = col("n_posts") <= (self._rare_posts or 0)
        frequent_df = self._edges.join(
            broadcast(state.filter(~is_rare).select("term_id", column)), "term_id"
        )
        if self._rare_posts is None:
            return frequent_df
        rare_df = self._rare_edges.join(
            state.filter(is_rare).select("term_id", column), is_small=False
        )
        return frequent_df.unionByName(rare_df.repartition(self._n_tasks, ROW_ID))
