import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from loanlake.llm.license_texts import (
    LICENSE_KEYWORD_PATTERN,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from loanlake.llm.licenses import scan_licenses
from loanlake.llm.queries import table
from tests.llm.corpus import (
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

FILES_SCHEMA = "path string, text string"
APACHE_HEADER = "".join(
    f"# {line}\n" for line in TEMPLATES["Apache-2.0"][1].splitlines()
)

# Synthetic files, each with its expected license, basis and license path ("." for its own path).
TREE = [
    (
        "app/LICENSE",
        f"Copyright 2020 A. Person\n\n{TEMPLATES['MIT'][1]}",
        "MIT",
        "license_file",
        ".",
    ),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("./app//a/b/deep.py", None, "MIT", "inherited", "app/LICENSE"),
    (
        "app/license.py",
        "Renew your licence to fish.",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    (
        "app/own.py",
        f"# All rights reserved.\n{APACHE_HEADER}\nx = 1",
        "Apache-2.0",
        "header",
        ".",
    ),
    (
        "app/lib/COPYING.txt",
        TEMPLATES["LGPL-2.1"][1].upper(),
        "LGPL-2.1",
        "license_file",
        ".",
    ),
    ("app/lib/x/y.c", "", "LGPL-2.1", "inherited", "app/lib/COPYING.txt"),
    ("app/library/z.c", "", "MIT", "inherited", "app/LICENSE"),
    ("app/closed/LICENSE.md", "Ask us first.", "NOASSERTION", "license_file", "."),
    ("app/closed/secret.c", "", "NOASSERTION", "inherited", "app/closed/LICENSE.md"),
    ("dual/LICENSE-ISC", TEMPLATES["ISC"][0], "ISC", "license_file", "."),
    (
        "dual/LICENSE-BSD",
        TEMPLATES["BSD-3-Clause"][1],
        "BSD-3-Clause",
        "license_file",
        ".",
    ),
    ("dual/tie.c", "", "ISC", "inherited", "dual/LICENSE-ISC"),
    (
        "long.txt",
        f"{generate_text(0, 100_000)}\n// SPDX-License-Identifier: GPL-2.0",
        "GPL-2.0",
        "header",
        ".",
    ),
    ("loose.txt", "nothing here", None, None, None),
    (None, "Released under the MIT licence", "MIT", "header", None),
    (None, None, None, None, None),
]


def test_resolves_headers_license_files_and_inheritance_without_python_udfs(
    spark, stored_plans
):
    result_df = scan_licenses(
        with_conflicting_columns(
            make_df(spark, [row[:2] for row in TREE], FILES_SCHEMA)
        )
    )
    expected = [
        (path, license_id, basis, path if source == "." else source)
        for path, _, license_id, basis, source in TREE
    ]
    assert collect_sorted_rows(
        result_df, "path", "license", "basis", "license_path"
    ) == sort_rows(expected)
    assert set(collect_sorted_rows(result_df, "file", "passages")) == {("mine", "mine")}
    assert stored_plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(stored_plans)
    )


def test_detects_multi_paragraph_headers_and_inline_notices(spark):
    def make_header(license_id):
        clauses = re.sub(
            r"\s(?=\d\. |This software is provided)", "\n\n", TEMPLATES[license_id][1]
        )
        return f"All rights reserved.\n \n{clauses}"

    filler = " ".join(
        first + second for first in "bcdfghjklm" for second in "qrstuvwxyz"
    )
    rows = [
        (
            "three.c",
            f"{filler}\n\n{make_header('BSD-3-Clause')}\n\n{filler}",
            "BSD-3-Clause",
        ),
        (
            "windows.c",
            make_header("BSD-3-Clause").replace("\n", "\r\n"),
            "BSD-3-Clause",
        ),
        (
            "two.c",
            f"{make_header('BSD-2-Clause')}\n\n{filler}\n\nAsk for permission.",
            "BSD-2-Clause",
        ),
        ("line.js", f"{filler}. Released under the MIT License. {filler}", "MIT"),
        ("wrapped.js", f"{filler}. Released under the ISC\nLicense. {filler}", "ISC"),
    ]
    result_df = scan_licenses(make_df(spark, [row[:2] for row in rows], FILES_SCHEMA))
    assert collect_sorted_rows(result_df, "path", "license") == sorted(
        row[::2] for row in rows
    )


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = {"A": ["license to use and to copy"], "B": ["license to sell"]}
    texts = ["license to use use by us", "to be or not", "copy and sell", "to sell"]

    def compute_tfidf(text):
        weights = {}
        for term, count in Counter(text.split()).items():
            idf = 1 + math.log(5 / (1 + sum(term in doc.split() for doc in texts)))
            weights[term] = (1 + math.log(count)) * idf
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    files_df = make_df(
        spark, [(f"{i}.txt", text) for i, text in enumerate(texts)], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, templates, min_cosine=0.1).where(
        "license IS NOT NULL"
    )
    expected_cosine = sum(
        weight * compute_tfidf(templates["A"][0])[term]
        for term, weight in compute_tfidf(texts[0]).items()
    )
    assert collect_sorted_rows(result_df, "license", "cosine") == [
        ("A", pytest.approx(expected_cosine))
    ]


def test_mention_among_rare_words_does_not_override_inherited_license(spark):
    rare_words = " ".join(first + second for first in "bcd" for second in "qrst")
    rows = [("app/LICENSE", TEMPLATES["ISC"][0])]
    rows += [("app/story.txt", f"{rare_words} released under the MIT License")]
    rows += [(f"app/{i}.txt", "nothing here") for i in range(200)]
    result_df = scan_licenses(make_df(spark, rows, FILES_SCHEMA)).where(
        "path = 'app/story.txt'"
    )
    assert collect_sorted_rows(result_df, "license", "basis") == [("ISC", "inherited")]


def test_detects_license_notices_in_corpus(spark, data_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights": RIGHTS_RESERVED,
    }
    expected = [
        (
            doc["doc_id"],
            next(
                (
                    license_id
                    for phrase, license_id in license_by_phrase.items()
                    if phrase in doc["text"]
                ),
                None,
            ),
        )
        for doc in read_stored_rows(data_dir, "documents")
    ]
    files_df = table(spark, data_dir, "documents").withColumn(
        "path", col("doc_id").cast("string")
    )
    assert collect_sorted_rows(scan_licenses(files_df), "doc_id", "license") == sorted(
        expected
    )


def test_every_template_matches_keyword_pattern():
    assert all(
        re.search(LICENSE_KEYWORD_PATTERN, text)
        for texts in TEMPLATES.values()
        for text in texts
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).count() == 0


def test_small_files_do_not_trigger_auto_broadcast(spark, stored_plans):
    rows = [
        ("app/LICENSE", TEMPLATES["ISC"][0]),
        *((f"app/{i}.py", "x") for i in range(50)),
    ]

    def count_broadcasts(session):
        stored_plans.clear()
        original_conf = session.conf.getAll
        result_df = scan_licenses(make_df(session, rows, FILES_SCHEMA))
        assert session.conf.getAll == original_conf
        plans = [
            *stored_plans,
            result_df._jdf.queryExecution().executedPlan().toString(),
        ]
        return [plan.count("BroadcastExchange") for plan in plans]

    no_auto_broadcast_session = spark.newSession()
    no_auto_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert count_broadcasts(spark.newSession()) == count_broadcasts(
        no_auto_broadcast_session
    )
