"""Detect licence notices in documents with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. L1 regularisation leaves a
few hundred of them, which are embedded in the query plan as a literal, so inference is a single projection of Spark SQL
functions with no Python UDF, join or shuffle. Anything other than a notice of a known family is classed as ``unknown``.

A *paragraph* ends at a blank line, or at a line break after a full stop, question mark or exclamation mark, so a
notice that wraps over several lines is not split. Negated text, as in "is not in the public domain", is removed up to
the end of its clause.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import with_pushdown_barrier, let
from prospectra.llm.columns import lookup_literal, text_or_empty
from prospectra.llm.license_texts import LICENSE_FAMILIES, HARD_NEGATIVES, LicenseFamily
from prospectra.llm.scratch import stored

UNKNOWN = "unknown"

LicenseFamilies = Mapping[str, LicenseFamily]

_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|\s*\n)"
_WORD = r"[\p{L}\p{N}]+"

# Matches a negation and the rest of its clause. "May not" and "must not" are exempt because they state conditions.
_NEGATION = (
    r"(?s)n(?:['’]t|(?<!\wn)(?:ot|or|ever|either|o longer))\s(?<!may not\s)(?<!must not\s)"
    r".*?(?=[,;!?]|[.:]\s|\sbut\s|$)"
)

_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]
_GRADIENT_STEPS = 250


class LicenseModel(NamedTuple):
    """Classifier parameters. ``intercepts`` and each n-gram's ``weights`` align with ``classes`` (``unknown`` first).

    Logits are divided by ``temperature``, and a family is predicted only if its probability exceeds ``threshold``.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float = 1.0
    threshold: float = 0.5


def split_paragraphs(text: Column) -> Column:
    """Split a text into paragraphs, keeping empty ones."""
    return F.split(text, _PARAGRAPH_BREAK)


def extract_ngrams(text: Column) -> Column:
    """Return the unigrams and bigrams of a text's lowercase alphanumeric tokens, with negated clauses removed."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(
                next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
            ),
        )

    normalized = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), _NEGATION, " not "
    )
    return let(F.regexp_extract_all(normalized, F.lit(_WORD), 0), append_bigrams)


def build_training_examples(
    docs: DataFrame,
    families: LicenseFamilies = LICENSE_FAMILIES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    n_background: int = 3000,
    n_variants: int = 16,
) -> DataFrame:
    """Generate labelled paragraphs (``text``, ``family``, ``wording``) for an unlabelled corpus.

    Each template and hard negative is one ``wording``, augmented into ``n_variants`` examples by word dropout. One
    paragraph from each of at most ``n_background`` documents is sampled as an ``unknown`` example, unless it resembles
    a template. Every second variant is appended to such a background paragraph, so that the words around a notice get
    no weight. Variants left without any of their family's required keywords are dropped.
    """
    sample_fraction = n_background / max(docs.count(), 1)
    sample_hash = F.xxhash64("doc_id", "text")
    sampled_df = docs.filter(
        F.pmod(sample_hash, F.lit(1 << 48)) < sample_fraction * (1 << 48)
    ).select(
        sample_hash.alias("draw"),
        let(
            split_paragraphs(text_or_empty()),
            lambda paragraphs: F.get(
                paragraphs, F.pmod(sample_hash, F.size(paragraphs)).cast("int")
            ),
        ).alias("text"),
    )
    family_lookup = _build_family_lookup(families)
    template_ngrams = F.flatten(F.map_values(family_lookup)["templates"])["grams"]
    shared_ngrams = F.array_intersect(
        extract_ngrams(F.col("text")), F.array_distinct(F.flatten(template_ngrams))
    )
    max_overlap = let(
        shared_ngrams,
        lambda ngrams: F.array_max(
            F.transform(template_ngrams, lambda x: _template_overlap(x, ngrams))
        ),
    )
    background_df = stored(
        sampled_df.filter(max_overlap < 0.6).orderBy("draw").limit(n_background)
    )

    notices = [
        {"family": name, "wording": template}
        for name, family in families.items()
        for template in family.templates
    ]
    notices += [{"family": UNKNOWN, "wording": negative} for negative in hard_negatives]
    n_examples = len(notices) * n_variants
    notice = lookup_literal(notices, "array<struct<family: string, wording: string>>")[
        F.expr(f"int(id / {n_variants})")
    ]
    retained_words = F.filter(
        F.split("wording", " "),
        lambda word, i: F.pmod(F.xxhash64("id", i), F.lit(8)) > 0,
    )
    variant_id = (F.pmod(F.xxhash64("draw"), F.lit(n_examples // 2)) * 2).alias("id")
    prefixes_df = background_df.groupBy(variant_id).agg(
        F.min_by("text", "draw").alias("setting")
    )
    variants_df = docs.sparkSession.range(n_examples, numPartitions=1).select(
        "id", F.inline(F.array(notice))
    )
    text = F.concat_ws(". ", "setting", F.array_join(retained_words, " "))
    examples_df = variants_df.join(prefixes_df, "id", "left").withColumn("text", text)
    has_keyword = F.arrays_overlap(
        extract_ngrams(F.col("text")),
        F.try_element_at(family_lookup, "family")["marks"],
    )
    valid_df = examples_df.filter((F.col("family") == UNKNOWN) | has_keyword).select(
        "text", "family", "wording"
    )
    return valid_df.union(background_df.select("text", F.lit(UNKNOWN), "text"))


def train_license_model(
    examples_df: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2048,
    l1_penalty: float = 0.00005,
    max_false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit the classifier on at most ``max_examples`` labelled paragraphs.

    Spark samples the examples and extracts the features, which are the ``max_features`` n-grams that occur in the most
    notices. NumPy then fits the small regression on the driver. A fifth of the ``wording`` groups are first held out
    with all their examples, so calibration uses only unseen wordings. Without a ``wording`` column, each text is its
    own group. The temperature minimises the holdout loss. The threshold is the lowest value, at least 0.5, that assigns
    a family to at most ``max_false_positive_rate`` of the unknown holdout examples. Training then continues on all
    examples. Rows with a null are ignored, and if no example has a known family, the model always predicts ``unknown``.
    """
    wording_hash = F.xxhash64(
        "wording" if "wording" in examples_df.columns else "text"
    ).alias("wording")
    hashed_df = (
        examples_df.select("text", "family", wording_hash)
        .dropna()
        .withColumn("draw", F.xxhash64("text", "family"))
    )
    limited_df = hashed_df.orderBy("draw").limit(max_examples)
    sample_df = stored(
        limited_df.select(
            "draw",
            "family",
            "wording",
            F.array_distinct(extract_ngrams(F.col("text"))).alias("grams"),
        )
    )
    counts_df = (
        sample_df.filter(F.col("family") != UNKNOWN)
        .select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
    )
    vocabulary = [
        row.gram
        for row in counts_df.orderBy(F.desc("count"), "gram").take(max_features)
    ]
    if not vocabulary:
        return LicenseModel([UNKNOWN], [0.0], {})

    vocabulary_ngrams = F.array_intersect(
        lookup_literal(vocabulary, "array<string>"), "grams"
    )
    rows = sorted(sample_df.withColumn("grams", vocabulary_ngrams).collect())
    classes = [UNKNOWN, *sorted({row.family for row in rows} - {UNKNOWN})]
    targets = np.array(
        [[row.family == name for name in classes] for row in rows], np.float32
    )
    features = np.zeros((len(rows), 1 + len(vocabulary)), bool)
    feature_index = {ngram: idx for idx, ngram in enumerate(vocabulary, 1)}
    for feature_row, row in zip(features, rows):
        feature_row[[0, *map(feature_index.get, row.grams)]] = True

    group_ids = np.array([row.wording for row in rows])
    weights = _fit_logistic_regression(
        features[group_ids % 5 > 0], targets[group_ids % 5 > 0], l1_penalty
    )
    unique_group_ids, first_idx = np.unique(group_ids, return_index=True)
    holdout_idx = first_idx[unique_group_ids % 5 == 0]
    calibration = _calibrate(
        _make_sparse_matmul(features[holdout_idx])(weights),
        targets[holdout_idx],
        max_false_positive_rate,
    )
    weights = (
        _fit_logistic_regression(features, targets, l1_penalty, weights)
        .astype(float)
        .round(3)
    )
    nonzero_weights = {
        ngram: weights[idx].tolist()
        for ngram, idx in feature_index.items()
        if weights[idx].any()
    }
    return LicenseModel(classes, weights[0].tolist(), nonzero_weights, *calibration)


def find_licenses(
    docs: DataFrame,
    model: LicenseModel,
    families: LicenseFamilies = LICENSE_FAMILIES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Classify each paragraph and add the ``findings``, ``license`` and ``licenses`` columns.

    A finding holds the zero-based ``paragraph`` index, its ``family`` and ``probability``, the family's best-matching
    ``template``, and the fraction (``overlap``) and count (``n_shared``) of that template's n-grams in the paragraph.
    It is ``confirmed`` if the overlap is at least ``min_overlap`` and at least that of every hard negative, and the
    paragraph has a required keyword of the family and no excluded keyword. Unconfirmed findings need manual review.

    ``licenses`` lists the confirmed families. ``license`` is the one with the highest evidence score, the sum of
    ``n_shared`` times ``probability`` over its confirmed findings, so the terms of a licence outweigh an "All rights
    reserved" header. Ties go to the last family by name, and the default is ``unknown``. Null and empty texts have no
    findings, and paragraphs are never truncated. All rows are preserved, including duplicates, empty input gives empty
    output, and existing columns with the three output names are replaced.
    """
    family_lookup = _build_family_lookup(families)
    negative_ngrams = lookup_literal(
        [_build_template_entry(text)["grams"] for text in hard_negatives],
        "array<array<string>>",
    )

    def match_templates(
        paragraph: Column, index: Column, family_name: Column, probability: Column
    ) -> Column:
        family = F.try_element_at(family_lookup, family_name)

        def score_template(ngrams: Column, template: Column) -> Column:
            size = F.size(template["grams"]).alias("size")
            return F.struct(
                _template_overlap(template["grams"], ngrams).alias("overlap"),
                size,
                template["text"].alias("text"),
            )

        def build_finding(ngrams: Column, best_match: Column) -> Column:
            overlap = F.zeroifnull(best_match["overlap"])
            required_overlap = F.greatest(
                F.array_max(
                    F.transform(negative_ngrams, lambda x: _template_overlap(x, ngrams))
                ),
                F.lit(min_overlap),
            )
            passes_keyword_check = F.arrays_overlap(
                ngrams, family["marks"]
            ) & ~F.arrays_overlap(ngrams, family["vetoes"])
            return F.struct(
                index.alias("paragraph"),
                family_name.alias("family"),
                probability.alias("probability"),
                best_match["text"].alias("template"),
                overlap.alias("overlap"),
                F.round(overlap * F.zeroifnull(best_match["size"]))
                .cast("int")
                .alias("n_shared"),
                ((overlap >= required_overlap) & passes_keyword_check)
                .eqNullSafe(True)
                .alias("confirmed"),
            )

        def evaluate_best_match(ngrams: Column) -> Column:
            best_match = F.array_max(
                F.transform(
                    family["templates"],
                    lambda template: score_template(ngrams, template),
                )
            )
            return let(best_match, lambda match: build_finding(ngrams, match))

        return let(F.array_distinct(extract_ngrams(paragraph)), evaluate_best_match)

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def apply_threshold(probabilities: Column) -> Column:
            max_probability = F.array_max(probabilities)
            family_name = F.element_at(
                F.lit(model.classes),
                F.array_position(probabilities, max_probability).cast("int"),
            )
            return F.when(
                (max_probability > model.threshold) & (family_name != UNKNOWN),
                match_templates(paragraph, index, family_name, max_probability),
            )

        return let(
            _softmax(
                _compute_logits(model, extract_ngrams(paragraph)), model.temperature
            ),
            apply_threshold,
        )

    def score_family(family_name: Column) -> Column:
        family_findings = F.filter(
            "findings",
            lambda finding: finding["confirmed"] & (finding["family"] == family_name),
        )
        evidence = F.aggregate(
            family_findings,
            F.lit(0.0),
            lambda acc, finding: acc + finding["n_shared"] * finding["probability"],
        )
        return F.struct(evidence, family_name.alias("family"))

    findings = F.filter(
        F.transform(split_paragraphs(text_or_empty()), classify_paragraph), F.isnotnull
    )
    confirmed_families = F.sort_array(
        F.array_distinct(
            F.filter("findings", lambda finding: finding["confirmed"])["family"]
        )
    )
    top_family = F.coalesce(
        F.array_max(F.transform(confirmed_families, score_family))["family"],
        F.lit(UNKNOWN),
    )
    return docs.withColumn("findings", with_pushdown_barrier(findings)).withColumns(
        {"license": top_family, "licenses": confirmed_families}
    )


def _build_family_lookup(families: LicenseFamilies) -> Column:
    """Build a map literal of each family's required and excluded keywords and its templates with distinct n-grams."""
    entries = {
        name: {
            "marks": required_keywords,
            "vetoes": excluded_keywords,
            "templates": [_build_template_entry(text) for text in templates],
        }
        for name, (required_keywords, templates, excluded_keywords) in families.items()
    }
    entry_schema = "marks: array<string>, vetoes: array<string>, templates: array<struct<text: string, grams: array<string>>>"
    return lookup_literal(entries, f"map<string, struct<{entry_schema}>>")


def _build_template_entry(template: str) -> dict:
    words = re.findall(
        r"[^\W_]+",
        re.sub(_NEGATION, " not ", template.lower().replace("licence", "license")),
    )
    return {
        "text": template,
        "grams": sorted({*words, *map(" ".join, zip(words, words[1:]))}),
    }


def _template_overlap(template_ngrams: Column, ngrams: Column) -> Column:
    return F.try_divide(
        F.size(F.array_intersect(ngrams, template_ngrams)), F.size(template_ngrams)
    )


def _compute_logits(model: LicenseModel, ngrams: Column) -> Column:
    # Map literal lookups are linear scans (the most frequent n-grams come first), so prefilter with a hash set.
    weights = lookup_literal(model.weights, "map<string, array<double>>")
    features = F.array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )
    intercepts = lookup_literal(model.intercepts, "array<double>")
    return F.aggregate(
        features,
        intercepts,
        lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
    )


def _softmax(logits: Column, temperature: float) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(
                values, lambda x: F.exp((x - max_logit) / temperature)
            ),
        )

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalize)


def _softmax_numpy(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    l1_penalty: float,
    initial_weights: np.ndarray | float = 0,
) -> np.ndarray:
    """Minimise the L1-regularised log loss by accelerated proximal gradient descent. Row 0 holds the intercepts."""
    matmul = _make_sparse_matmul(features)
    matmul_transposed = _make_sparse_matmul(features.T)
    # The curvature along a feature is at most half its row sum in the Gram matrix.
    step_sizes = 2 / np.maximum(
        matmul_transposed(features.sum(axis=1, keepdims=True, dtype=np.float32)), 1
    )
    shrinkage = step_sizes * l1_penalty * len(targets)
    shrinkage[0] = 0
    weights = lookahead = (
        np.zeros((features.shape[1], targets.shape[1]), np.float32) + initial_weights
    )
    for iteration in range(_GRADIENT_STEPS):
        updated = lookahead - step_sizes * matmul_transposed(
            _softmax_numpy(matmul(lookahead)) - targets
        )
        thresholded = updated - updated.clip(-shrinkage, shrinkage)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights


def _make_sparse_matmul(
    binary_matrix: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that left-multiplies its argument by the sparse ``binary_matrix``."""
    rows, columns = np.nonzero(binary_matrix)
    nonempty_rows, row_starts = np.unique(rows, return_index=True)

    def multiply(matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(binary_matrix), matrix.shape[1]), matrix.dtype)
        product[nonempty_rows] = np.add.reduceat(
            matrix.T.take(columns, axis=1), row_starts, axis=1
        ).T
        return product

    return multiply


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, max_false_positive_rate: float
) -> tuple[float, float]:
    """Return the temperature and threshold. Platt's label smoothing avoids overconfidence on an error-free holdout."""
    if not len(targets):
        return 1.0, 0.5
    smoothing = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    smoothed_targets = np.where(
        targets > 0, 1 - smoothing, smoothing / (targets.shape[1] - 1)
    )
    temperature = max(
        _TEMPERATURES,
        key=lambda t: (
            smoothed_targets * np.log(_softmax_numpy(logits / t) + 1e-12)
        ).sum(),
    )
    negative_scores = _softmax_numpy(logits / temperature)[targets[:, 0] > 0, 1:].max(
        axis=1
    )
    return temperature, max(
        0.5,
        float(
            np.quantile(
                np.append(negative_scores, 0),
                1 - max_false_positive_rate,
                method="higher",
            )
        ),
    )
