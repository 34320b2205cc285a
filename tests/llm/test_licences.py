import re
import textwrap

import pytest

from cartlake.llm import queries
from cartlake.llm.licences import find_notices, scan_licences, train_licence_model
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, load_texts_by_id
from tests.support import get_final_plan, values

# Sentences that are not in the training data. The projects and companies in them are fictional.
HELD_OUT_LICENCE_TEXTS = {
    "Teapot is open source and comes with the MIT licence.": "MIT",
    "We publish our code under the APACHE LICENSE (version 2.0).": "Apache",
    "Covered by the GNU General Public License, either version 2 or any later one.": "GPL",
    "The library falls under the GNU Lesser General Public License.": "LGPL",
    "Our server uses the GNU Affero General Public License.": "AGPL",
    "Photo: A. Person, CC BY-SA 4.0": "CC-BY-SA",
    "Slides are CC BY-NC 4.0, so do not sell them.": "CC-BY-NC",
    "Figures may be reused under CC BY 4.0.": "CC-BY",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Redistribution and use in source and binary forms, with or without changes, are permitted.": "BSD",
    "Licensed under the Teapot Public License, Version 2.0.": "unknown",
    "The pub lost its license after complaints from the general public.": "unknown",
    "Researchers at MIT released version 3 of their robot.": "unknown",
    "Er kommt mit dem Zug.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "")])
    )


def test_classifies_held_out_notices_without_false_positives(spark, model):
    licences_df = scan_licences(
        documents(spark, enumerate(HELD_OUT_LICENCE_TEXTS)), model
    )
    assert (
        dict(
            zip(
                HELD_OUT_LICENCE_TEXTS,
                (licence for _, licence in values(licences_df, "doc_id", "licence")),
            )
        )
        == HELD_OUT_LICENCE_TEXTS
    )


def test_classification_is_independent_of_line_wrapping(spark, model):
    notices = HELD_OUT_LICENCE_TEXTS | {
        "Released under the MIT License": "MIT",
        "under the terms of the GNU General Public License": "GPL",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL",
    }
    wrapped = {
        line_break.join(textwrap.wrap(notice, width, break_long_words=False)): (
            [] if family == "unknown" else [family]
        )
        for notice, family in notices.items()
        for width in range(1, len(notice))
        for line_break in ("\n", "\r\n * ")
    }
    licences_df = scan_licences(documents(spark, enumerate(wrapped)), model)
    assert (
        dict(
            zip(
                wrapped,
                (families for _, families in values(licences_df, "doc_id", "families")),
            )
        )
        == wrapped
    )


def test_wrapped_notices_are_not_merged_with_adjacent_text(spark, model):
    texts = {
        "SPDX-License-Identifier: Apache-2.0\nReleased under the MIT\nLicense": [
            "Apache",
            "MIT",
        ],
        "All rights\nreserved.\nParts are under the GNU General\nPublic\nLicense.": [
            "GPL",
            "proprietary",
        ],
        "Apache License\nMIT License": ["Apache", "MIT"],
        "She studied at MIT\n\nLicense plates are blue.": [],
    }
    licences_df = scan_licences(documents(spark, enumerate(texts)), model)
    assert values(licences_df, "doc_id", "families") == list(enumerate(texts.values()))


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs = documents(spark, [(1, "first line\nPermission is hereby granted")])
    assert values(find_notices(docs, model), "paragraph", "family", "confirmed") == [
        (1, "MIT", False)
    ]


def test_handles_edge_case_rows_and_multiple_notices(spark, model):
    mit = "Released under the MIT License."
    two_notices = "All rights reserved.\n\nSPDX-License-Identifier: Apache-2.0"
    rows = [
        (None, mit),
        (-3, f"{LONG_TEXT} {mit}"),
        (-2, mit),
        (-2, mit),
        (-1, two_notices),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    expected = [
        (None, ["MIT"]),
        (-3, ["MIT"]),
        (-2, ["MIT"]),
        (-1, ["Apache", "proprietary"]),
    ]
    expected += [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert (
        values(scan_licences(documents(spark, rows), model), "doc_id", "families")
        == expected
    )


def test_detects_sample_licences_without_python_udfs(spark, sample_dir):
    markers = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    expected = {
        doc_id: sorted(family for marker, family in markers.items() if marker in text)
        for doc_id, text in load_texts_by_id(sample_dir).items()
    }
    licences_df = queries.document_licences(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_final_plan(licences_df))
    assert dict(values(licences_df, "doc_id", "families")) == expected
