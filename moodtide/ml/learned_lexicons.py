"""Lexicons learned from posts, by label propagation from seed keywords or by supervised training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from moodtide.functions.lexicon import NEGATIVE, POSITIVE, SENTIMENT_RULES, KeywordRules
from moodtide.ml.features import DEFAULT_TEXT_COLUMN
from moodtide.ml.term_graph import TermGraph
from moodtide.operators.table import filter_sentiment, filter_non_null_text
from moodtide.scaling.workspace import truncate_lineage

# Non-monotone line search: the objective may increase, but not above its maximum over this many recent accepted steps.
_OBJECTIVE_HISTORY_SIZE = 10


def expand_lexicon(
    posts: DataFrame,
    text_col: str = "filtered_text",
    rules: KeywordRules = SENTIMENT_RULES,
    n_passes: int = 10,
) -> DataFrame:
    """Score every term from 0 (negative) to 1 (positive) by label propagation from the seed keywords.

    Each pass sets every post's score to the mean over its terms, then every term's score to the mean over its posts.
    Seed keywords are clamped to 0 or 1, and all other terms are initialized to 0.5.
    """
    term = col("term")
    seed = when(term.isin(*rules.keywords[POSITIVE]), 1.0).when(
        term.isin(*rules.keywords[NEGATIVE]), 0.0
    )
    with TermGraph.of(posts, text_col) as graph:
        state = graph.vocabulary.withColumn("seed", seed).withColumn(
            "score", coalesce("seed", lit(0.5))
        )
        for _ in range(n_passes):
            propagated = graph.exchange(
                state, "score", avg("score"), {"sum": col("post")}
            )
            score = coalesce("seed", col("sum") / col("n_posts"))
            state = truncate_lineage(propagated.withColumn("score", score).drop("sum"))
    return state.select(
        "term", "n_posts", col("seed").isNotNull().alias("is_seed"), "score"
    )


def sentiment_term_weights(
    labelled: DataFrame,
    text_col: str = DEFAULT_TEXT_COLUMN,
    penalty: float = 0.005,
    tolerance: float = 5e-6,
    max_passes: int = 500,
) -> DataFrame:
    """Fit a Positive vs. Negative logistic regression with one weight per term, without scaling or an intercept.

    Minimizes the mean loss plus ``penalty`` times the sum of squared weights, until no partial derivative exceeds
    ``tolerance``. Each step follows the Newton direction under the assumption that terms occur independently. The
    approximate Hessian is diagonal plus rank one, so inverting it takes a single extra sum. Step sizes follow
    Barzilai and Borwein (1988), and a step that overshoots is retried at half the size.
    """
    examples = filter_sentiment(
        filter_non_null_text(labelled, text_col), [POSITIVE, NEGATIVE]
    )
    n_rows = examples.count()
    weight = col("weight")
    gradient = col("slope")
    delta = col("move")
    term_prob = col("n_posts") / n_rows
    diagonal = 2 * penalty + term_prob * (1 - term_prob) / 4
    approx_curvature = (
        F.sum(delta * delta * diagonal) + F.sum(delta * term_prob) ** 2 / 4
    )
    aggregations = [
        F.max(F.abs(gradient)).alias("steepest"),
        F.sum(col("loss") / n_rows + penalty * weight * weight).alias("objective"),
        try_divide(
            approx_curvature, F.sum(delta * (gradient - col("old_slope")))
        ).alias("step"),
        (
            F.sum(term_prob * gradient / diagonal)
            / (4 + F.sum(term_prob * term_prob / diagonal))
        ).alias("common_slope"),
    ]

    signed = examples.withColumn(
        "sign", when(col("sentiment") == POSITIVE, 1).otherwise(-1)
    )
    with TermGraph.of(signed, text_col, carry=["sign"]) as graph:
        state = graph.vocabulary.withColumns({"weight": lit(0.0), "slope": lit(0.0)})
        step, rank_one_coef, objectives = 1.0, 0.0, []
        for _ in range(max_passes):
            proposed = state.withColumn(
                "move", -step * (gradient - term_prob * rank_one_coef) / diagonal
            )
            evaluated = _with_loss_and_gradient(
                graph,
                proposed.withColumns({"weight": weight + delta, "old_slope": gradient}),
            )
            trial = truncate_lineage(
                evaluated.withColumn(
                    "slope", 2 * penalty * weight - col("pull") / n_rows
                )
            )
            stats = trial.agg(*aggregations).first()
            if stats.steepest is None or stats.steepest <= tolerance:
                return trial.select("term", "n_posts", "weight")
            if objectives and stats.objective > max(
                objectives[-_OBJECTIVE_HISTORY_SIZE:]
            ):
                step /= 2
            else:
                state, step, rank_one_coef = (
                    trial.select(state.columns),
                    stats.step or step,
                    stats.common_slope,
                )
                objectives.append(stats.objective)
    raise RuntimeError(f"The term weights did not converge within {max_passes} passes")


def _with_loss_and_gradient(graph: TermGraph, state: DataFrame) -> DataFrame:
    """Add per-term ``loss`` (each post's loss split evenly over its terms) and ``pull`` (the negative loss gradient)."""
    margin = col("sign") * col("post")
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    messages = {"pull": col("sign") / (1 + exp(margin)), "loss": loss / col("n_terms")}
    return graph.exchange(state, "weight", F.sum("weight"), messages)
