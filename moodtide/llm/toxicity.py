"""Length-adjusted toxicity scoring using a weighted lexicon and Aho-Corasick matching on normalized text.

A lexicon entry is a word, a phrase, or a stem such as ``idiot*`` that matches any longer word with that prefix.
Exceptions are zero-weight entries. Matches contained in a longer match are discarded, so the exception
"trash can" suppresses "trash".
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    rtrim,
    when,
    xxhash64,
)

from moodtide.llm.batches import apply_kernel, sanitize_utf8, with_kernel_columns
from moodtide.llm.folding import TextNormalizer
from moodtide.llm.minhash import MinHasher
from moodtide.llm.sampling import sample_per_class
from moodtide.llm.scratch import Scratch
from moodtide.ml.persistence import get_model_folder, replacing_model
from moodtide.sources import files
from moodtide.sources.tables import literal_table

# Common abusive English terms. Terms that are rarely benign have higher weights.
ABUSIVE_TERM_WEIGHTS = {
    "asshole": 1.0,
    "bastard": 0.9,
    "bitch": 0.9,
    "clown": 0.6,
    "cretin": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "fuck": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "i hate you": 1.0,
    "idiot": 1.0,
    "idiot*": 1.0,
    "imbecile": 1.0,
    "kill yourself": 2.0,
    "loser": 0.8,
    "losers": 0.8,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.7,
    "piece of shit": 1.5,
    "scum": 0.9,
    "scumbag": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.6,
    "worthless": 0.7,
}
# Harmless phrases that contain one of the terms above.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

TOXICITY_THRESHOLD = 0.7
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(3, 13)
_MIN_DOC_FREQUENCY = 3
# Toxic-to-clean frequency ratios: entries are learned at or above the first and become exceptions below the second.
_TOXIC_RATIO = 8.0
_HARMLESS_RATIO = 3.0
_HALF_WEIGHT_RATIO = 16.0
# Required log-likelihood ratio margin, in nats, over what the best candidate would reach by chance.
_EVIDENCE_MARGIN = 2.0
# Smoothing term added to the word count so that one match in a very short text does not produce an extreme load.
_LENGTH_PRIOR = 16
_LOAD_FLOOR = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic function that maps the log of a text's ``load`` to a toxicity score.

    ``load`` is the total match weight divided by the square root of the word count, so longer texts need more matches
    for the same score, but padding does not hide an abusive passage. The defaults work without training.
    """

    weights: Mapping[str, float] = field(default_factory=ABUSIVE_TERM_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    slope: float = 3.0
    intercept: float = 7.5

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the model most recently saved at ``path``."""
        params = json.loads(
            files.read_text(spark, f"{get_model_folder(spark, path)}/lexicon.json")
        )
        return cls(**params | {"exceptions": tuple(params["exceptions"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as human-readable JSON. Any existing model stays available until the write completes."""
        with replacing_model(spark, path) as model_dir:
            files.write_text(
                spark,
                f"{model_dir}/lexicon.json",
                json.dumps(asdict(self), ensure_ascii=False, indent=1),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_matches``, ``load`` and ``score`` (0 to 1) for each full ``text``, without a shuffle.

        Null and empty texts have zero load and get the minimum score. All rows are kept, including duplicates, and
        empty input produces empty output. Existing columns are preserved unless an output column has the same name.
        """
        return with_kernel_columns(
            docs,
            sanitize_utf8(),
            self._score,
            "n_words long, n_matches long, load double, score double",
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(
            apply_kernel(sanitize_utf8(), self._score, "score double")["score"]
            < threshold
        )

    def match_weights(self, normalized_text: str) -> list[float]:
        """Return the match weights for a normalized text, excluding exceptions and matches inside longer ones."""
        if not len(self._automaton):
            return []
        padded = f" {normalized_text} "
        matches = [
            (end - length, -end, weight)
            for end, (length, is_stem, weight) in self._automaton.iter(padded)
            if not is_stem or padded[end + 1] != " "
        ]
        weights, max_end = [], -1
        for _, neg_end, weight in sorted(matches):
            if -neg_end > max_end:
                max_end = -neg_end
                weights.append(weight)
        return [weight for weight in weights if weight]

    def _score(self, texts: pa.Array) -> dict:
        normalized_texts = list(map(TextNormalizer().fold, texts.to_pylist()))
        matches = list(map(self.match_weights, normalized_texts))
        n_words = np.array([text.count(" ") + bool(text) for text in normalized_texts])
        load = np.array([sum(weights) for weights in matches]) / np.sqrt(
            n_words + _LENGTH_PRIOR
        )
        score = _sigmoid(self.slope * np.log(load + _LOAD_FLOOR) + self.intercept)
        return {
            "n_words": n_words,
            "n_matches": list(map(len, matches)),
            "load": load,
            "score": score,
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        normalizer = TextNormalizer()
        automaton = ahocorasick.Automaton()
        entries = {**self.weights, **dict.fromkeys(self.exceptions, 0.0)}
        # "1" normalizes to "i" but can also mean "l". Add those variants first so that real entries overwrite them.
        for l_variant in "il":
            for entry, weight in entries.items():
                if term := normalizer.fold(entry).replace("l", l_variant):
                    is_stem = entry.endswith(STEM_WILDCARD)
                    pattern = f" {term}" if is_stem else f" {term} "
                    automaton.add_word(pattern, (len(pattern), is_stem, weight))
        automaton.make_automaton()
        return automaton


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_examples_per_class: int = 10_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Extend a lexicon with words and stems that predict toxicity, in any language, and calibrate its scores.

    ``labels`` must have ``doc_id`` and ``toxic`` (0 or 1) columns. Other values and nulls are ignored, and documents
    with both labels are treated as toxic. Training uses up to ``max_examples_per_class`` full texts per label, one per
    id, and learns up to ``max_entries`` entries and as many exceptions. If either class has no examples,
    ``base_model`` is returned unchanged.
    """
    base_model = base_model or ToxicityModel()
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sampled_labels = sample_per_class(
        valid_labels, "toxic", "doc_id", max_examples_per_class
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = _deduplicate_examples(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
            scratch,
        )
        entry_counts = scratch.store(_count_entries_by_class(examples))
        is_word = ~col("entry").endswith(STEM_WILDCARD)
        toxic_total, clean_total, n_candidates = entry_counts.agg(
            F.sum(when(is_word, col("toxic"))),
            F.sum(when(is_word, col("clean"))),
            count_if(col("toxic") + col("clean") >= _MIN_DOC_FREQUENCY),
        ).first()
        if not toxic_total or not clean_total:
            return base_model
        scored_entries = _score_entries(
            entry_counts, toxic_total / (toxic_total + clean_total)
        )
        weights = {
            **base_model.weights,
            **_select_toxic_entries(scored_entries, n_candidates, max_entries),
        }
        exceptions = (
            *base_model.exceptions,
            *_select_harmless_entries(scored_entries, weights, max_entries),
        )
        return _calibrate_model(
            replace(base_model, weights=weights, exceptions=exceptions), examples
        )


def _deduplicate_examples(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop near-duplicates within each class; otherwise every word of a heavily duplicated text would look toxic."""
    hasher = MinHasher(shingle_words=2, n_bands=8, band_rows=3)
    hashed = scratch.store(
        hasher.sign(examples).select(
            "toxic", "text", "bands", xxhash64("doc_id").alias("draw")
        )
    )
    bands = hashed.select("toxic", "draw", explode("bands").alias("band"))
    duplicates = bands.withColumn(
        "first", F.min("draw").over(Window.partitionBy("toxic", "band"))
    ).filter("draw > first")
    return hashed.join(
        broadcast(duplicates.select("draw")), "draw", "left_anti"
    ).select("draw", "toxic", "text")


def _count_entries_by_class(examples: DataFrame) -> DataFrame:
    """Count word and stem occurrences in toxic and clean texts, counting each word once per text.

    A stem's toxic count excludes its most frequent toxic word, so "loser" alone cannot make "lose*" look toxic.
    """

    def extract_distinct_words(texts: pa.Array) -> dict:
        return {
            "words": [
                list(set(text.split()))
                for text in map(TextNormalizer().fold, texts.to_pylist())
            ]
        }

    tokenized = with_kernel_columns(
        examples, sanitize_utf8(), extract_distinct_words, "words array<string>"
    )
    toxic_doc_hash = when(col("toxic") == 1, col("draw"))
    word_counts = (
        tokenized.select("draw", "toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("toxic") == 0).alias("clean"),
            F.min(toxic_doc_hash).alias("first"),
            F.max(toxic_doc_hash).alias("last"),
            F.sum("toxic").alias("toxic"),
        )
    )
    entries = word_counts.withColumn(
        "entry", explode(array("word", *_candidate_stems(col("word"))))
    ).dropna(subset="entry")
    excluded_count = when(
        col("entry").endswith(STEM_WILDCARD), F.max("toxic")
    ).otherwise(0)
    return entries.groupBy("entry").agg(
        (F.min("first") < F.max("last")).alias("in_several_texts"),
        (F.sum("toxic") - excluded_count).alias("toxic"),
        F.sum("clean").alias("clean"),
    )


def _score_entries(entry_counts: DataFrame, toxic_share: float) -> DataFrame:
    """Add each entry's smoothed toxic-to-clean frequency ratio and its log-likelihood ratio against equal rates."""
    toxic, clean = col("toxic"), col("clean")

    def compute_llr_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * log(count / ((toxic + clean) * share))
        ).otherwise(0.0)

    return entry_counts.withColumns(
        {
            "ratio": (toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1),
            "evidence": compute_llr_term(toxic, toxic_share)
            + compute_llr_term(clean, 1 - toxic_share),
        }
    )


def _select_toxic_entries(
    scored_entries: DataFrame, n_candidates: int, limit: int
) -> dict[str, float]:
    significant = scored_entries.filter(
        (col("ratio") >= _TOXIC_RATIO)
        & (col("evidence") >= math.log(n_candidates + 1) + _EVIDENCE_MARGIN)
        & col("in_several_texts")
    )
    ratios = (
        significant.orderBy(desc("evidence"), "entry")
        .select("entry", "ratio")
        .take(limit)
    )
    return {entry: ratio / (ratio + _HALF_WEIGHT_RATIO) for entry, ratio in ratios}


def _select_harmless_entries(
    scored_entries: DataFrame, weights: Mapping[str, float], limit: int
) -> list[str]:
    """Find false positives: words and stems that match the lexicon but are about as common in clean as toxic texts."""
    lexicon = literal_table(
        scored_entries.sparkSession,
        [(entry,) for entry in weights],
        "matched_by string",
    )
    entry_text = rtrim("entry", lit(STEM_WILDCARD))
    harmless = scored_entries.filter(
        (col("ratio") < _HARMLESS_RATIO) & (col("clean") >= _MIN_DOC_FREQUENCY)
    )
    candidates = harmless.withColumn(
        "matched_by", explode(array("entry", *_candidate_stems(entry_text)))
    )
    matched = (
        candidates.join(broadcast(lexicon), "matched_by", "left_semi")
        .select("entry", "clean")
        .distinct()
    )
    return [row.entry for row in matched.orderBy(desc("clean"), "entry").take(limit)]


def _candidate_stems(word: Column) -> list[Column]:
    return [
        when(F.length(word) > n, concat(left(word, lit(n)), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    ]


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Refit the slope and intercept by logistic regression.

    L2 regularization towards the current values keeps separable labels from producing a step function.
    """
    loads, labels = np.array(
        sorted(model.score(examples).select("load", "toxic").collect())
    ).T
    features = np.column_stack([np.log(loads + _LOAD_FLOOR), np.ones(len(loads))])
    coefficients = prior = np.array([model.slope, model.intercept])
    for _ in range(200):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + coefficients - prior
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + np.eye(2), gradient
        )
        coefficients = coefficients - step / max(1.0, np.abs(features @ step).max())
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
