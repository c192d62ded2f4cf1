"""Test per-file license detection. The repositories, paths and copyright holders are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from playmill.llm.license_scan import TemplateIndex, scan_licenses
from playmill.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    collect_and_check_passthrough,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "repo string, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Works. All rights reserved."
NO_LICENSE = (None, None, None)
SPDX_TAGS = "GPL-2.0-only GPL-3.0-or-later LGPL-2.1-or-later AGPL-3.0-only EPL-2.0 BUSL-1.1 GPL-2.0+".split()
HEADERS = {
    **{
        f"// SPDX-License-Identifier: {tag}": tag
        for tag in [*SPDX_TAGS, "MIT OR Apache-2.0"]
    },
    "<!-- SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note -->": "GPL-2.0 WITH Linux-syscall-note",
    "/* SPDX-License-Identifier: ask the landlord */": "NOASSERTION",
    "# Licensed under the Example Works Fair Use License": "NOASSERTION",
    "# Licensed under the GNU General Public License, version 7": "NOASSERTION",
    "# This file is part of Example. Licensed under the MIT license. See the top folder for more.": "MIT",
    "# SPDX-License-Identifier: MIT OR ISC\nx = 1\n# GPLv3": "GPL-3.0 AND (MIT OR ISC)",
    f"{STANDARD_TEXTS['MIT']}\n\n{STANDARD_TEXTS['GPL-3.0']}": "GPL-3.0 AND MIT",
}
# Full license texts installed on many systems, mapped from file name to SPDX identifier.
SYSTEM_LICENSE_TEXTS = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def build_commented_source(text):
    return "".join(f"# {line}\n" for line in text.split("\n")) + generate_text(
        "code", 300
    )


def test_files_use_own_notice_or_inherit_nearest_license_file(spark, like_a_cluster):
    files = [
        (
            "a",
            "LICENSE",
            f"{COPYRIGHT_NOTICE}\n\n{STANDARD_TEXTS['MIT']}",
            "MIT",
            "own",
            "LICENSE",
        ),
        (
            "a",
            "src/deep/er/main.py",
            generate_text(1, 40),
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "src/license.py",
            "def check_license(): pass",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "lib/COPYING",
            f"{COPYRIGHT_NOTICE}\n\n{STANDARD_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
            "own",
            "lib/COPYING",
        ),
        ("a", "./lib//x/empty.c", "", "BSD-3-Clause", "inherited", "lib/COPYING"),
        ("a", "library/null.c", None, "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/gnu.sh",
            build_commented_source(f"{COPYRIGHT_NOTICE}\n{STANDARD_TEXTS['LGPL-2.1']}"),
            "LGPL-2.1",
            "own",
            "lib/gnu.sh",
        ),
        (
            "a",
            "dual/LICENSE-MIT",
            "Released under the MIT Licence.",
            "MIT",
            "own",
            "dual/LICENSE-MIT",
        ),
        (
            "a",
            "dual/LICENSE-2.0.txt",
            STANDARD_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "own",
            "dual/LICENSE-2.0.txt",
        ),
        ("a", "dual/x", "x", "Apache-2.0 AND MIT", "inherited", "dual/LICENSE-2.0.txt"),
        (
            "a",
            "odd/licence.md",
            "Ask the landlord.",
            "NOASSERTION",
            "inherited",
            "odd/licence.md",
        ),
        (
            "a",
            "odd/x/y",
            "Her driving licence had expired.",
            "NOASSERTION",
            "inherited",
            "odd/licence.md",
        ),
        ("a", None, "no path", "MIT", "inherited", "LICENSE"),
        *[("a", "twice", "SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "own", "twice")]
        * 2,
        ("a", "twice", "another text at that path", "MIT", "inherited", "LICENSE"),
        ("b", "src/main.py", generate_text(2, 40), *NO_LICENSE),
        (
            "b",
            "long",
            f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            "long",
        ),
        (
            "b",
            "closed",
            COPYRIGHT_NOTICE,
            "LicenseRef-All-Rights-Reserved",
            "own",
            "closed",
        ),
        (
            "b",
            "open",
            f"{COPYRIGHT_NOTICE}\n" * 40 + "\nMIT License",
            "MIT",
            "own",
            "open",
        ),
        (
            None,
            "d/UNLICENSE",
            STANDARD_TEXTS["Unlicense"],
            "Unlicense",
            "own",
            "d/UNLICENSE",
        ),
        (None, "d/e", None, "Unlicense", "inherited", "d/UNLICENSE"),
        (None, None, None, *NO_LICENSE),
    ]
    files += [
        ("c", name, build_commented_source(text), name, "own", name)
        for name, text in TEMPLATES
    ]
    files += [
        ("a", "x.c", f"{header}\nint x;", name, "own", "x.c")
        for header, name in HEADERS.items()
    ]
    bundled_text = f"{STANDARD_TEXTS['MIT']}\n\n{STANDARD_TEXTS['Apache-2.0']}"
    files += [("d", "LICENSE", bundled_text, "Apache-2.0 AND MIT", "own", "LICENSE")]
    files += [
        (
            "f",
            "LICENSE",
            f"{generate_text(4, 90)}\nReleased under the MIT License.",
            "MIT",
            "own",
            "LICENSE",
        )
    ]
    files += [
        (
            "e",
            "LICENSE",
            f"{generate_text(3, 90)}\n\nAll Rights Reserved.",
            "NOASSERTION",
            "inherited",
            "LICENSE",
        )
    ]
    for path in (
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name in SYSTEM_LICENSE_TEXTS
    ):
        files.append(
            (
                path.name,
                "COPYING",
                path.read_text(),
                SYSTEM_LICENSE_TEXTS[path.name],
                "own",
                "COPYING",
            )
        )
    files_df = with_conflicting_columns(
        spark.createDataFrame([file[:3] for file in files], SCHEMA),
        replaced="license license_path",
    )
    scanned_rows = collect_and_check_passthrough(scan_licenses(files_df))
    actual = [
        (
            row.repo,
            row.path,
            row.text,
            row.license,
            row.license_origin,
            row.license_path,
        )
        for row in scanned_rows
    ]
    assert_rows_equal(actual, files)


def test_prefilter_does_not_drop_matches(spark, monkeypatch):
    rng = random.Random(1)
    templates = [
        *TEMPLATES,
        ("Own-1", "Ask Zoë first"),
        ("Own-2", "Kiwi"),
        ("Own-3", "7.5 in"),
    ]

    def add_noise(text):
        return " ".join(
            rng.choice([word] * 6 + ["", f"x{word}", word.upper()])
            for word in text.split()
        )

    files = [
        ("r", str(i), add_noise(text)) for i, (_, text) in enumerate(templates * 4)
    ]
    input_dfs = spark.createDataFrame(files, SCHEMA), spark.createDataFrame(
        templates, "license string, text string"
    )
    prefiltered_rows = scan_licenses(*input_dfs).collect()
    assert {"Own-1", "Own-2", "Own-3", None} <= {
        row.license for row in prefiltered_rows
    }
    monkeypatch.setattr(TemplateIndex, "telling_pattern", lambda index, min_cosine: "")
    assert_rows_equal(scan_licenses(*input_dfs), prefiltered_rows)


def test_cosine_similarity_matches_full_tfidf_vectors(spark):
    rng = random.Random(2)

    def generate_sentence():
        return " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 25)))

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    templates = [(f"licence {i % 4}", generate_sentence()) for i in range(7)]
    passages = [(i, f"{generate_sentence()} unseen") for i in range(40)]

    def build_tfidf_vector(text):
        doc_freqs = {
            term: len({name for name, body in templates if term in count_terms(body)})
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(5 / (1 + doc_freqs[term])))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    templates_df = spark.createDataFrame(
        [*templates, (None, "a"), ("no text", None)], "license string, text string"
    )
    matches = (
        TemplateIndex(templates_df)
        .match(spark.createDataFrame(passages, "passage int, text string"))
        .collect()
    )
    assert len(matches) == len(passages)
    template_vectors = [(build_tfidf_vector(body), name) for name, body in templates]
    for row in matches:
        passage_vector = build_tfidf_vector(passages[row.passage][1])
        cosine, name = max(
            (sum(passage_vector[term] * vector[term] for term in passage_vector), name)
            for vector, name in template_vectors
        )
        assert (row.license, row.cosine) == (name, pytest.approx(cosine, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
