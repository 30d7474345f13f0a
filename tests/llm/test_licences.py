import json
import re
from dataclasses import asdict

import numpy as np
import pytest

from coursetally.llm import licences
from coursetally.llm.licence_notices import TEMPLATES
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, get_executed_plan

# Synthetic licence notices and negative examples; none are in the classifier's training data.
HELD_OUT_EXAMPLES = {
    "Our parser is licensed under the MIT license, see the file for details.": "mit",
    "The code is released under the Apache 2.0 licence.": "apache",
    "/* Licensed under the Apache License,\n * Version 2.0 (the License) */": "apache",
    "All scripts here are distributed under the terms of the GNU GPL v2 or later.": "gpl",
    "This library is licensed under the GNU Lesser General Public License version 3": "lgpl",
    "The server is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Photo by a friend, licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Figures are licensed under CC BY 4.0.": "cc-by",
    "These lecture notes are licensed under CC BY-NC 4.0.": "cc-by-nc",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The data set is released under CC0 1.0.": "public-domain",
    "He lost his license and moved to Boston to work at MIT.": "unknown",
    "Apache helicopters flew over version 2.0 of the map.": "unknown",
    "We reserved all tables and know our rights.": "unknown",
    "Ich gehe mit dir und mit ihm.": "unknown",
    "This tool is licensed under the Frobnitz Community License.": "unknown",
    "A general strike closed the public library for 3 days.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licences.train(spark)


def scan_licences(spark, model, texts):
    rows = [
        (i, f"{generate_text(i, 30)}.\n{text}\n\n{generate_text(i + 1, 30)}")
        for i, text in enumerate(texts)
    ]
    return sorted(
        licences.scan_documents(make_documents_df(spark, rows), model).collect()
    )


def test_classifies_held_out_paragraphs(spark, model):
    assert (
        dict(
            zip(
                HELD_OUT_EXAMPLES,
                (
                    row["family"]
                    for row in scan_licences(spark, model, HELD_OUT_EXAMPLES)
                ),
            )
        )
        == HELD_OUT_EXAMPLES
    )


def test_detects_templates_with_high_recall_and_no_wrong_family(spark, model):
    results = list(
        zip(
            TEMPLATES,
            scan_licences(spark, model, [template.text for template in TEMPLATES]),
        )
    )
    assert [
        template
        for template, row in results
        if row["family"] not in (template.family, "unknown")
    ] == []
    assert sum(
        row["licence"] == template.licence for template, row in results
    ) >= 0.97 * len(results)


def test_find_notices_drops_predictions_without_matching_template(spark, model):
    docs = make_documents_df(
        spark, [(1, "On the history of the GNU General Public License")]
    )
    assert licences.classify_paragraphs(docs, model).first()["family"] == "gpl"
    assert licences.find_notices(docs, model).collect() == []


def test_scan_handles_edge_cases_and_multiple_notices_without_python_udfs(spark, model):
    two_notice_row = (
        1,
        f"Released under the MIT License.\n{generate_text(1, 50_000)}\n\nAll rights reserved.",
    )
    result_df = licences.scan_documents(
        make_documents_df(spark, [two_notice_row, two_notice_row, *EDGE_CASE_ROWS]),
        model,
    )
    expected_edge_cases = [
        (doc_id, 0, []) for doc_id in {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    ]
    expected = [(1, 2, ["LicenseRef-Proprietary", "MIT"]), *expected_edge_cases]
    assert_rows(result_df.select("doc_id", "n_notices", "licences"), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_classify_paragraphs_computes_softmax_without_shuffle(spark, model):
    result_df = licences.classify_paragraphs(
        make_documents_df(spark, [(1, "Tous droits réservés, droits")]), model
    )
    ngrams = ["tous", "droits", "réservés", "tous droits", "droits réservés"]
    exp_logits = np.exp(
        np.sum([model.intercepts, *(model.weights[ngram] for ngram in ngrams)], axis=0)
    )
    assert_rows(
        result_df,
        [(1, 0, "proprietary", float(exp_logits.max() / exp_logits.sum()), ngrams)],
    )
    assert not re.search("Exchange|from_json", get_executed_plan(result_df))


def test_model_json_round_trip(spark, model):
    restored = licences.LicenceModel(**json.loads(json.dumps(asdict(model))))
    assert scan_licences(spark, restored, HELD_OUT_EXAMPLES) == scan_licences(
        spark, model, HELD_OUT_EXAMPLES
    )


def test_empty_input(spark, model):
    assert scan_licences(spark, model, []) == []
