"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs). A classifier that only has to
separate two related languages can focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when

from meterline.llm.batches import PaddedTexts, list_array, map_text_batches
from meterline.llm.columns import text_or_empty
from meterline.llm.frames import materialize, with_struct_fields
from meterline.llm.sampling import sample_per_label
from meterline.sources.tables import read_table, write_table

UNDETERMINED = "und"
# Each classifier has 64 kB of weights, and all of them are shipped to every task.
MAX_CLASSIFIERS = 2048

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-aryan": "bn gu hi mr ne pa si ur".split(),
    "iranian": "fa ku ps tg".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv mg ms su tl".split(),
}

_NGRAM_ORDERS = (1, 2, 3, 4)
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
# Slope of the logistic function that maps a margin to a score. A margin of 1 scores 0.98.
_MARGIN_SCALE = 4.0
_MODEL_SCHEMA = pa.schema(
    {
        "side": pa.list_(pa.string()),
        "rival": pa.list_(pa.string()),
        "weights": pa.binary(),
    }
)

Families = Mapping[str, Sequence[str]]
Languages = tuple[str, ...]
LanguageGroupPair = tuple[Languages, Languages]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: language ``families`` and SVM weights for each pair of language groups."""

    families: Sequence[Languages]
    machines: Mapping[LanguageGroupPair, np.ndarray]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a 0-1 ``score`` that increases with its smallest pairwise margin.

        Each row is classified independently on its full text, so duplicate rows are preserved and
        empty input gives empty output. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the model has no languages. Ties are broken alphabetically by code.
        Existing columns with the same names as the output columns are overwritten.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.families:
            return with_struct_fields(docs, unknown)
        predicted = map_text_batches(self._predict, "lang_pred string, score double")
        return with_struct_fields(
            docs, when(_has_letter(), predicted).otherwise(unknown)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table: a row per classifier, and one per family (null ``rival``)."""
        rows = [{"side": family} for family in self.families] + [
            {"side": positive, "rival": negative, "weights": weights.tobytes()}
            for (positive, negative), weights in self.machines.items()
        ]
        write_table(
            spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA)), path
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        family_indices, scores = self._tournament(features, self.families)
        languages = np.empty(len(texts), object)
        for index in np.unique(family_indices):
            mask = family_indices == index
            members = self.families[index]
            predicted, confidence = self._tournament(
                features[mask], _to_singleton_groups(members)
            )
            languages[mask] = np.array(members, object)[predicted]
            scores[mask] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages), scores], ["lang_pred", "score"]
        )

    def _tournament(
        self, features: np.ndarray, groups: Sequence[Languages]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and confidence of the group with the largest minimum margin, per row."""
        min_margins = np.full((len(groups), len(features)), np.inf)
        for i, j in combinations(range(len(groups)), 2):
            margins = np.einsum(
                "ij,j->i", features, self.machines[groups[i], groups[j]]
            )
            min_margins[i] = np.minimum(min_margins[i], margins)
            min_margins[j] = np.minimum(min_margins[j], -margins)
        return (
            min_margins.argmax(axis=0),
            (1 + np.tanh(_MARGIN_SCALE / 2 * min_margins.max(axis=0))) / 2,
        )


def train_language_identifier(
    examples: DataFrame,
    examples_per_class: int = 2000,
    families: Families = LANGUAGE_FAMILIES,
    penalty: float = 10.0,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of ``examples``; ``doc_id`` is only used for sampling.

    Each binary classifier is fitted in its own task, on at most about ``examples_per_class`` full
    texts per class, split evenly among that class's languages. Rows without a language or a letter
    are ignored, and duplicate rows count once. Raises if more than ``MAX_CLASSIFIERS`` are needed.
    """
    training_df = examples.select("doc_id", "text", "lang")
    sample = materialize(
        sample_per_label(training_df, "lang", col("doc_id"), examples_per_class)
        .filter(_has_letter())
        .select(
            "lang",
            "rank",
            map_text_batches(
                _extract_sparse_features, "at array<int>, value array<float>"
            ).alias("x"),
        )
        .select("lang", "rank", "x.*")
    ).frame
    languages = [
        row.lang for row in sample.select("lang").distinct().take(MAX_CLASSIFIERS + 2)
    ]
    observed_families = _group_by_family(languages, families)
    pairs = [
        pair
        for groups in (observed_families, *map(_to_singleton_groups, observed_families))
        for pair in combinations(groups, 2)
    ]
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            "There are too many values of lang, or too few of them are in a family"
        )
    assignments = [
        (language, pair_id, sign, -(-examples_per_class // len(group)))
        for pair_id, pair in enumerate(pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    if not assignments:
        return LanguageIdentifier(observed_families, {})

    def fit_classifier(rows: pa.Table) -> pa.Table:
        weights = _fit_svm(
            rows.sort_by([("rank", "ascending"), ("lang", "ascending")]), penalty
        )
        return pa.table(
            {"contest": rows["contest"][:1], "weights": [weights.tobytes()]}
        )

    assignment_table = pa.table(
        list(zip(*assignments)), ["lang", "contest", "sign", "quota"]
    )
    fitted = (
        sample.join(
            broadcast(examples.sparkSession.createDataFrame(assignment_table)), "lang"
        )
        .filter("rank <= quota")
        .groupBy("contest")
        .applyInArrow(fit_classifier, "contest long, weights binary")
    )
    classifiers = {
        pairs[i]: np.frombuffer(weights, np.float32) for i, weights in fitted.collect()
    }
    return LanguageIdentifier(observed_families, classifiers)


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load the model saved at ``path``, to label other corpora without retraining."""
    rows = read_table(spark, path).select(*_MODEL_SCHEMA.names).collect()
    families = sorted(tuple(positive) for positive, negative, _ in rows if not negative)
    classifiers = {
        (tuple(positive), tuple(negative)): np.frombuffer(weights, np.float32)
        for positive, negative, weights in rows
        if negative
    }
    return LanguageIdentifier(families, classifiers)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _to_singleton_groups(languages: Languages) -> list[Languages]:
    return [(language,) for language in languages]


def _group_by_family(languages: list[str], families: Families) -> list[Languages]:
    family_by_code = {code: codes for codes in families.values() for code in codes}
    groups = (
        set(family_by_code.get(code, [code])).intersection(languages)
        for code in languages
    )
    return sorted({tuple(sorted(group)) for group in groups})


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    padded = PaddedTexts(pc.utf8_lower(texts))
    buckets = np.stack(list(padded.gram_buckets(_NGRAM_ORDERS, _FEATURE_BITS)))
    frequencies = np.empty((len(texts), _NUM_FEATURES), np.float32)
    for row, start, end in zip(frequencies, padded.bounds, padded.bounds[1:]):
        ngrams = buckets[:, start:end].ravel()
        row[:] = np.bincount(ngrams, minlength=_NUM_FEATURES)
        row /= len(ngrams)
    return np.sqrt(frequencies, out=frequencies)


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    indices = [np.flatnonzero(row).astype(np.int32) for row in features]
    values = [row[row_indices] for row, row_indices in zip(features, indices)]
    return pa.StructArray.from_arrays(
        [list_array(indices), list_array(values)], ["at", "value"]
    )


def _fit_svm(rows: pa.Table, penalty: float, tolerance: float = 0.05) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008.
    """
    indices = [row_indices.astype(np.intp) for row_indices in rows["at"].to_numpy()]
    values = rows["value"].to_numpy()
    signs = rows["sign"].to_pylist()
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(signs))
    ridge = 1 / (2 * penalty)
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > tolerance:
        max_step = 0.0
        for row in rng.permutation(len(signs)):
            gradient = (
                signs[row] * (weights[indices[row]] @ values[row])
                - 1
                + ridge * duals[row]
            )
            step = max(-gradient / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[indices[row]] += step * signs[row] * values[row]
                max_step = max(max_step, abs(step))
    return weights.astype(np.float32)
