import math
import re
from collections import Counter
from pathlib import Path

import pytest

from prospectra.llm import jobs
from prospectra.llm.license_texts import LICENSE_FAMILIES, HARD_NEGATIVES, LicenseFamily
from prospectra.llm.licenses import (
    LicenseModel,
    find_licenses,
    train_license_model,
    build_training_examples,
)
from tests.llm.corpus import make_corpus_df, make_text, with_extra_columns
from tests.support.compare import rows_of, collect_sorted_tuples

# Synthetic notices and sentences; none has the same wording as a template or a hard negative.
HELD_OUT_NOTICES = {
    "Copyright 2020 A. Writer. This code is released under the MIT license, see COPYING.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file otherwise.': "apache",
    "The library is distributed under the BSD 3-Clause license.": "bsd",
    "THIS WORK IS LICENSED UNDER THE GNU GENERAL\nPUBLIC LICENSE, VERSION 2.": "gpl",
    "The plugin is licensed under the GNU Lesser General Public License.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Files here are subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by a reader, licensed under CC BY 4.0": "cc-by",
    "User contributions licensed under CC BY-SA 3.0.": "cc-by-sa",
    "This article is licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "cc-by-nc",
    "The logo is licensed under CC BY-ND 4.0!": "cc-by-nd",
    "To the extent possible, this work is dedicated to the public domain worldwide.": "public-domain",
    "© 2019 Example Press. All Rights Reserved.": "proprietary",
    "A fishing license is available to the general public at the office.": "unknown",
    "The album was released under another name.": "unknown",
    "Er kam mit dem Rad, und sie kam mit.": "unknown",
    "Licensed under the Imaginary Source License, version 4.": "unknown",
    "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "cc-by-nd",
    "Shared under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Licence.": "cc-by-nc",
    "This work is not dedicated to the public domain.": "unknown",
    "The icons aren't licensed under the Apache License 2.0.": "unknown",
    "It was never released under the GNU General Public License but is released under the MIT licence.": "mit",
}

# Full license texts installed by Debian and its derivatives, with their expected families.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LICENSE_FILE_LABELS = {
    "Apache-2.0": "apache",
    "BSD": "bsd",
    "CC0-1.0": "public-domain",
    **dict.fromkeys(["GPL-1", "GPL-2", "GPL-3"], "gpl"),
    **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], "lgpl"),
    **dict.fromkeys(["MPL-1.1", "MPL-2.0"], "mpl"),
    **dict.fromkeys(["Artistic", "GFDL-1.2", "GFDL-1.3"], "unknown"),
}


def plain_grams(text):
    negation_pattern = r"(?s)(n['’]t|\b((?<!may )(?<!must )not|nor|never|neither|no longer))\s.*?(?=[,;!?]|[.:]\s|\sbut\s|$)"
    words = re.findall(
        r"[^\W_]+",
        re.sub(negation_pattern, " not ", text.lower().replace("licence", "license")),
    )
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def reference_findings(text, model):
    for paragraph_index, paragraph in enumerate(
        re.split(r"(?<=[.!?])\n|\n\s*\n", text)
    ):
        ngrams = plain_grams(paragraph)
        logits = map(
            sum,
            zip(
                model.intercepts,
                *(model.weights[ngram] for ngram in ngrams & model.weights.keys()),
            ),
        )
        exp_logits = [math.exp(logit / model.temperature) for logit in logits]
        family = model.classes[exp_logits.index(max(exp_logits))]
        probability = max(exp_logits) / sum(exp_logits)
        if family != "unknown" and probability > model.threshold:
            keywords, templates, excluded_keywords = LICENSE_FAMILIES[family]
            (overlap, n_shared), (negative_overlap, _) = (
                max(
                    (
                        len(ngrams & ref_ngrams) / len(ref_ngrams),
                        len(ngrams & ref_ngrams),
                    )
                    for ref_ngrams in map(plain_grams, texts)
                )
                for texts in (templates, HARD_NEGATIVES)
            )
            confirmed = (
                overlap >= max(0.6, negative_overlap)
                and not ngrams.isdisjoint(keywords)
                and ngrams.isdisjoint(excluded_keywords)
            )
            yield paragraph_index, family, probability, overlap, n_shared, confirmed


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(
        build_training_examples(jobs.read_corpus_table(spark, sample_dir))
    )


def test_classifies_held_out_notices_and_rejects_negatives(spark, model):
    rows = [
        (n, f"{make_text(40, n)}.\n{notice}\n\n{make_text(40, -n, 'de')}")
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    result = rows_of(find_licenses(make_corpus_df(spark, rows), model))
    assert (
        dict(zip(HELD_OUT_NOTICES, (row["license"] for row in result)))
        == HELD_OUT_NOTICES
    )
    assert {finding["paragraph"] for row in result for finding in row["findings"]} == {
        1
    }
    assert len(model.weights) < 600 and 0.5 <= model.threshold < 1


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES_DIR / name).exists() for name in LICENSE_FILE_LABELS),
    reason="No licence texts here.",
)
def test_classifies_full_license_texts_despite_mentions_of_other_licenses(spark, model):
    docs_df = make_corpus_df(
        spark,
        [
            (None, (SYSTEM_LICENSES_DIR / name).read_text(), None, name)
            for name in LICENSE_FILE_LABELS
        ],
    )
    assert (
        dict(collect_sorted_tuples(find_licenses(docs_df, model), "source", "license"))
        == LICENSE_FILE_LABELS
    )


def test_findings_and_labels_match_reference(spark, model):
    notices = [
        *HELD_OUT_NOTICES,
        *HARD_NEGATIVES,
        *(text for family in LICENSE_FAMILIES.values() for text in family.templates),
    ]
    texts = [f"{make_text(20, n)}.\n" + "\n\n".join(notices[n::29]) for n in range(29)]
    for row in rows_of(find_licenses(make_corpus_df(spark, enumerate(texts)), model)):
        expected, family_scores = (
            list(reference_findings(row["text"], model)),
            Counter(),
        )
        actual = [
            tuple(value for key, value in finding.items() if key != "template")
            for finding in row["findings"]
        ]
        assert actual == [pytest.approx(finding) for finding in expected]
        for _, family_name, probability, _, n_shared, confirmed in expected:
            family_scores[family_name] += confirmed * probability * n_shared
        assert row["license"] == max(family_scores, key=family_scores.get) and row[
            "licenses"
        ] == sorted(+family_scores)


def test_sums_scores_and_breaks_ties_by_family_name_descending(spark):
    model = LicenseModel(
        ["unknown", "a", "b"],
        [0.0] * 3,
        {"alpha": [0.0, 900.0, 0.0], "beta": [0.0, 0.0, 900.0]},
    )
    families = {
        "a": LicenseFamily(["alpha"], ["Alpha terms"]),
        "b": LicenseFamily(["beta"], ["Beta terms"], vetoes=["draft"]),
    }
    texts = [
        "Alpha terms.\nBeta terms.",
        "Alpha terms.\nBeta terms.\nAlpha terms.",
        "Beta terms, draft.",
    ]
    result_df = find_licenses(make_corpus_df(spark, enumerate(texts)), model, families)
    assert collect_sorted_tuples(result_df, "doc_id", "license") == [
        (0, "b"),
        (1, "a"),
        (2, "unknown"),
    ]


def test_detects_sample_corpus_notices_without_false_positives(
    spark, model, sample_dir
):
    family_by_keyword = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public": "gpl",
        "MIT License": "mit",
        "All rights reserved": "proprietary",
    }
    result = rows_of(find_licenses(jobs.read_corpus_table(spark, sample_dir), model))
    assert {row["license"] for row in result} == {
        "unknown",
        *family_by_keyword.values(),
    }
    for row in result:
        assert row["licenses"] == [
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row["text"]
        ]


def test_prediction_requires_template_confirmation(spark, model):
    docs_df = make_corpus_df(spark, [(1, "Released under the MIT License.")])
    [row] = rows_of(
        find_licenses(
            docs_df,
            model,
            {"mit": LicenseFamily(["mit"], ["Quite another wording of the notice"])},
        )
    )
    assert row["license"] == "unknown"
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("mit", False)]
    assert collect_sorted_tuples(
        find_licenses(docs_df, model._replace(threshold=1.0)), "findings"
    ) == [([],)]


def test_handles_edge_case_rows(spark, model):
    multi_license_text = (
        "All rights reserved.\r\nReleased under the MIT License.\nAll rights reserved."
    )
    texts = [
        None,
        "",
        "\n\n?",
        multi_license_text,
        multi_license_text,
        make_text(150_000, 1) + " Licensed under the Apache License, Version 2.0.",
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, [(None, text) for text in texts]),
        "license",
        "findings",
        "family",
    )
    result = rows_of(find_licenses(docs_df, model))
    assert [row["licenses"] for row in result] == [[]] * 3 + [
        ["mit", "proprietary"]
    ] * 2 + [["apache"]]
    assert {row["family"] for row in result} == {"mine"}
    assert find_licenses(make_corpus_df(spark, []), model).isEmpty()


def test_model_without_license_families_predicts_unknown(spark):
    examples_df = spark.createDataFrame(
        [("text", "unknown"), (None, "mit"), ("text", None)],
        "text string, family string",
    )
    result_df = find_licenses(
        make_corpus_df(spark, [(1, "All rights reserved.")]),
        train_license_model(examples_df),
    )
    assert collect_sorted_tuples(result_df, "license") == [("unknown",)]
    mit_examples_df = build_training_examples(
        make_corpus_df(spark, [(None, None)])
    ).filter("family = 'mit'")
    assert {
        template for (template,) in collect_sorted_tuples(mit_examples_df, "wording")
    } == set(LICENSE_FAMILIES["mit"].templates)
