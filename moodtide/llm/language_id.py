"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM trained on only
two related languages can focus on the few features that distinguish them.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    posexplode,
    size,
    split,
)

from moodtide.llm.batches import (
    to_bytes_and_offsets,
    iter_chunk_slices,
    apply_kernel,
    to_list_array,
    lists_to_matrix,
    sizes_to_offsets,
    sanitize_utf8,
    with_kernel_columns,
)
from moodtide.llm.sampling import sample_per_class
from moodtide.llm.scratch import Scratch
from moodtide.ml.persistence import get_model_folder, replacing_model
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.sources.tables import literal_table

# ISO 639-1 codes by language family. Unlisted languages fall under OTHER_FAMILY.
FAMILIES = {
    "austronesian": ("id", "jv", "ms", "tl"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
OTHER_FAMILY = "other"
UNDETERMINED = "und"

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Caps the weights at 64 MB, since they are shipped to every task.
_MAX_SVMS = 1024
_DENSE_BATCH_ROWS = 32
# Augment each training text with excerpts of these word counts so the SVMs also handle short texts.
_EXCERPT_WORDS = (2, 4, 12)
_SVM_COST = 2.0
_EPOCHS = 8
# Sigmoid slope that gives 98% confidence to a text on the SVM margin.
_CONFIDENCE_SLOPE = 4.0
_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass linear classifier with one weight row per class pair, in ``combinations`` order."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its confidence.

        Ties are broken by the highest minimum margin, then by class order.
        """
        margins = np.einsum("tf,mf->tm", features, self.weights)
        pair_margins = np.full(
            (len(features), len(self.classes), len(self.classes)), np.inf
        )
        first, second = np.triu_indices(len(self.classes), 1)
        pair_margins[:, first, second], pair_margins[:, second, first] = (
            margins,
            -margins,
        )
        confidence = np.exp(
            -np.logaddexp(0, -_CONFIDENCE_SLOPE * pair_margins.min(axis=2))
        )
        predictions = ((pair_margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[predictions],
            confidence[np.arange(len(features)), predictions],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load the model most recently saved to ``path``."""
        classifiers = {
            family: OneVsOneClassifier(
                classes, np.frombuffer(weights, "<f4").reshape(-1, _N_FEATURES)
            )
            for family, classes, weights in spark.read.parquet(
                get_model_folder(spark, path)
            ).collect()
        }
        return cls(classifiers.pop(None), classifiers)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per classifier. Any existing model at ``path`` stays readable until the write completes."""
        classifiers = {None: self.families, **self.languages}
        rows = [
            (family, clf.classes, clf.weights.astype("<f4").tobytes())
            for family, clf in classifiers.items()
        ]
        with replacing_model(spark, path) as folder:
            literal_table(
                spark, rows, "family string, classes array<string>, weights binary"
            ).write.parquet(folder)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and ``score`` (0 to 1) based on the full ``text``, without a shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. All rows
        are preserved, including duplicates, and empty input gives empty output. Ties resolve to the classifier's
        first class. Existing columns are preserved unless they share a name with an output column.
        """
        return with_kernel_columns(
            docs,
            sanitize_utf8(),
            self._identify,
            "family string, lang_pred string, score double",
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.3,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: any trained language) scoring at least ``min_score``.

        If the model is empty and ``languages`` is not given, there is no basis for rejecting a language, so every
        text containing a letter passes.
        """
        if not self.languages and languages is None:
            return docs.filter(sanitize_utf8().rlike(_LETTER))

        def matches_filter(texts: pa.Array) -> dict:
            preds = self._identify(texts)
            allowed = [
                lang != UNDETERMINED if languages is None else lang in languages
                for lang in preds["lang_pred"]
            ]
            return {"wanted": np.array(allowed) & (preds["score"] >= min_score)}

        return docs.filter(
            apply_kernel(sanitize_utf8(), matches_filter, "wanted boolean")["wanted"]
        )

    def _identify(self, texts: pa.Array) -> dict:
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.languages))
        texts = texts.take(valid_rows)
        for chunk in iter_chunk_slices(texts, max_rows=_DENSE_BATCH_ROWS):
            rows = valid_rows[chunk]
            features = _extract_features(texts[chunk])
            family[rows], score[rows] = self.families.decide(features)
            for family_name in set(family[rows]):
                in_family = family[rows] == family_name
                language[rows[in_family]], confidence = self.languages[
                    family_name
                ].decide(features[in_family])
                score[rows[in_family]] *= confidence
        return {"family": family, "lang_pred": language, "score": score}


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_texts_per_class: int = 1000,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Each SVM is trained in its own task on at most ``max_texts_per_class`` distinct full texts per class, so
    duplicate texts count once.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_utf8().alias("text"))
    labelled = labelled.filter(col("text").rlike(_LETTER))
    with Scratch(docs.sparkSession, "language-id") as scratch:
        sample = scratch.store(
            sample_per_class(labelled, "lang", "text", max_texts_per_class)
        )
        by_family = _group_by_family(
            [row.lang for row in sample.select("lang").distinct().collect()], families
        )
        class_sets = [
            list(by_family.values()),
            *([[lang] for lang in langs] for langs in by_family.values()),
        ]
        class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
        weights = _train_pairwise_svms(
            sample,
            [pair for pairs in class_pairs for pair in pairs],
            max_texts_per_class,
        )
    family_weights, *lang_weights = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    classifiers = {
        family: OneVsOneClassifier(langs, coefs)
        for (family, langs), coefs in zip(by_family.items(), lang_weights)
    }
    return LanguageIdentifier(
        OneVsOneClassifier(list(by_family), family_weights), classifiers
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Group language tags by family. Regional tags such as ``pt-BR`` fall back to their base language's family."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    by_family = defaultdict(list)
    for tag in sorted(languages):
        by_family[
            family_by_code.get(tag)
            or family_by_code.get(re.split("[-_]", tag.lower())[0], OTHER_FAMILY)
        ].append(tag)
    return dict(by_family)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of hashed 2- to 4-byte n-grams."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )[keep_mask]
    data = data[keep_mask]
    discard_bin = len(texts) * _N_FEATURES
    counts = np.zeros(discard_bin, np.float32)
    ngrams = data.astype(np.uint32)
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[shift:]
        bins = row_offsets[shift:] | (ngrams * np.uint32(0x9E3779B1)) >> (
            32 - _FEATURE_BITS
        )
        bins[row_offsets[shift:] != row_offsets[:-shift]] = discard_bin
        counts += np.bincount(bins, minlength=discard_bin + 1)[:-1]
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_sparse_features(texts: pa.Array) -> dict:
    indices, values = [], []
    for chunk in iter_chunk_slices(texts, max_rows=_DENSE_BATCH_ROWS):
        features = _extract_features(texts[chunk])
        rows, columns = np.divmod(np.flatnonzero(features > 0), _N_FEATURES)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(features)))
        indices.append(to_list_array(columns.astype(np.int16), offsets))
        values.append(to_list_array(features[rows, columns], offsets))
    return {"slots": pa.concat_arrays(indices), "values": pa.concat_arrays(values)}


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    max_texts: int,
) -> np.ndarray:
    """Train an SVM per pair of language sets and return one weight row each. The first set is the positive class."""
    if len(class_pairs) > _MAX_SVMS:
        raise ValueError(
            f"{len(class_pairs)} pairs of languages are too many; divide the languages into smaller families"
        )
    if not class_pairs:
        return np.zeros((0, _N_FEATURES), np.float32)
    assignments = [
        (svm_id, lang, sign, max(max_texts // len(langs), 1))
        for svm_id, pair in enumerate(class_pairs)
        for sign, langs in zip((1, -1), pair)
        for lang in langs
    ]
    assignments = literal_table(
        sample.sparkSession,
        assignments,
        "machine int, lang string, sign int, n_texts int",
    )
    words = split("text", r"\s+")
    excerpts = [
        array_join(F.slice(words, (size(words) / n).cast("int") + 1, n), " ")
        for n in _EXCERPT_WORDS
    ]
    examples = ensure_parallelism(sample).select(
        "lang", "rank", posexplode(array("text", *excerpts)).alias("excerpt", "text")
    )
    examples = with_kernel_columns(
        examples,
        col("text"),
        _extract_sparse_features,
        "slots array<short>, values array<float>",
    )
    train_data = (
        examples.drop("text")
        .join(broadcast(assignments), "lang")
        .filter(col("rank") <= col("n_texts"))
    )
    svms = train_data.groupBy("machine").applyInArrow(
        _train_svm, "machine int, weights array<float>"
    )
    return lists_to_matrix(svms.toArrow().sort_by("machine")["weights"])


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a class-balanced linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "rank", "excerpt")]
    )
    signs = examples["sign"].to_pylist()
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )
    row_slices = [
        slice(*bounds)
        for bounds in pairwise(
            sizes_to_offsets(pc.list_value_length(examples["slots"]).to_numpy())
        )
    ]
    regularization = {
        sign: signs.count(sign) / (len(signs) * _SVM_COST) for sign in (1, -1)
    }
    weights = np.zeros(_N_FEATURES)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(signs)):
            sign, columns, features = (
                signs[row],
                indices[row_slices[row]],
                values[row_slices[row]],
            )
            gradient = (
                sign * (weights[columns] * features).sum()
                - 1
                + regularization[sign] * duals[row]
            )
            if step := max(-gradient / (1 + regularization[sign]), -duals[row]):
                duals[row] += step
                weights[columns] += step * sign * features
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": pa.array([weights], pa.list_(pa.float32())),
        }
    )
