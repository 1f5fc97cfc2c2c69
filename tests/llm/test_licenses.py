"""Tests for license detection. All repositories and copyright holders are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import product

import pytest

from millage.llm.license_texts import (
    FULL_TEXTS,
    ABBREVIATION_EXPANSIONS,
    STANDARD_TEXTS,
    TEMPLATES,
)
from millage.llm.licenses import match_templates, scan_licenses
from tests.llm.support import (
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, in_order, rows


def files(spark, records):
    return with_conflicting_columns(
        frame(spark, "doc_id long, repo string, path string, text string", records)
    )


def format_as_comment_header(text):
    return "".join(
        f"# {line}\n"
        for line in f"Copyright 2020 Quill Ltd. All rights reserved.\n{text}".splitlines()
    )


def wrap_paragraphs(text, width):
    return "\n\n".join(
        textwrap.fill(" ".join(paragraph.split()), width)
        for paragraph in text.split("\n\n")
    )


def assert_licenses(spark, path, cases):
    result_df = scan_licenses(
        files(spark, [(n, str(n), path, text) for n, (_, text) in enumerate(cases)])
    )
    actual = rows(result_df.select("doc_id", "license"))
    mismatches = [(n, cases[n][0], name) for n, name in actual if name != cases[n][0]]
    assert (
        len(actual) == len(cases) and not mismatches
    ), f"{len(mismatches)} of {len(cases)} are wrong: {mismatches}"


def test_similarities_match_brute_force(spark):
    def count_terms(text):
        return Counter(
            re.findall(
                r"[^\W\d_]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text.lower())
            )
        )

    def compute_tfidf(text, kind):
        corpus = [
            terms
            for terms, template in zip(template_terms, TEMPLATES, strict=True)
            if template.kind == kind
        ]
        doc_freq = {
            term: sum(term in terms for terms in corpus) or len(corpus)
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(len(corpus) / doc_freq[t]))
            for t, n in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_best_match(text):
        text_vectors = {kind: compute_tfidf(text, kind) for kind in ("notice", "full")}
        scores = []
        for (name, _, kind), template_vector in zip(
            TEMPLATES, template_vectors, strict=True
        ):
            name_terms = {
                *count_terms(name),
                *map(ABBREVIATION_EXPANSIONS.get, name.lower().split("-")),
            } & template_vector.keys()
            if name_terms <= text_vectors[kind].keys():
                scores.append(
                    (
                        sum(
                            weight * text_vectors[kind].get(term, 0)
                            for term, weight in template_vector.items()
                        ),
                        name,
                    )
                )
        return max(scores)

    template_terms = [count_terms(template.text) for template in TEMPLATES]
    template_vectors = [compute_tfidf(text, kind) for _, text, kind in TEMPLATES]
    passages = [
        f"Copyright 1999 {generate_text(seed, 3)}\n{template.text}"
        for seed, template in enumerate(TEMPLATES)
    ]
    passages += [
        re.sub(r"(?i)apache|mozilla|lesser|\d", "", passage) for passage in passages
    ]
    matches = rows(
        match_templates(
            frame(spark, "passage_id int, passage string", enumerate(passages)),
            TEMPLATES,
            0,
        )
    )
    assert [row[1] for row in matches] == pytest.approx(
        [find_best_match(passage)[0] for passage in passages]
    )
    assert [row[2] for row in matches[: len(TEMPLATES)]] == [
        template.license for template in TEMPLATES
    ]


def test_prefers_file_header_then_nearest_license_file(spark):
    long_text = f"{generate_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 50)}"
    cases = [
        ("a", "LICENSE", STANDARD_TEXTS["MIT"], "MIT", "LICENSE", "license_file"),
        ("a", "main.py", "print()", "MIT", "LICENSE", "inherited"),
        ("a", "main.py", "print()", "MIT", "LICENSE", "inherited"),
        ("a", "license.py", None, "MIT", "LICENSE", "inherited"),
        (
            "a",
            "lib/COPYING.txt",
            STANDARD_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "lib/COPYING.txt",
            "license_file",
        ),
        ("a", "./lib//x/y/z.c", "", "GPL-2.0", "lib/COPYING.txt", "inherited"),
        (
            "a",
            "library/z.c",
            f"A driving license {generate_text(3, 9)}",
            "MIT",
            "LICENSE",
            "inherited",
        ),
        (
            "a",
            "lib/b.py",
            format_as_comment_header(STANDARD_TEXTS["BSD-3-Clause"]) + "x = 1",
            "BSD-3-Clause",
            "lib/b.py",
            "header",
        ),
        (
            "a",
            "lib/c.md",
            "All rights reserved.\nx\nReleased under the MIT License.",
            "MIT",
            "lib/c.md",
            "header",
        ),
        ("a", "lib/d.md", long_text, "CC-BY-NC-4.0", "lib/d.md", "header"),
        (
            "a",
            "lib/e.c",
            "// SPDX-License-Identifier: MPL-2.0\nint x;",
            "MPL-2.0",
            "lib/e.c",
            "header",
        ),
        (
            "a",
            "lib/f.py",
            "# a remark on licences\n" * 20_000,
            "GPL-2.0",
            "lib/COPYING.txt",
            "inherited",
        ),
        (
            "a",
            "own/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "own/LICENSE",
            "license_file",
        ),
        ("a", "own/a.c", "int x;", "NOASSERTION", "own/LICENSE", "inherited"),
        (
            "a",
            "two/LICENSE-A",
            STANDARD_TEXTS["ISC"],
            "ISC",
            "two/LICENSE-A",
            "license_file",
        ),
        (
            "a",
            "two/LICENSE-B",
            STANDARD_TEXTS["ISC"],
            "ISC",
            "two/LICENSE-B",
            "license_file",
        ),
        ("a", "two/a.c", "int x;", "ISC", "two/LICENSE-B", "inherited"),
        ("a", None, "int x;", None, None, "none"),
        ("b", "lib/a.c", "int x;", None, None, "none"),
        (None, "LICENSE.md", None, "NOASSERTION", "LICENSE.md", "license_file"),
        (None, "", "int x;", "NOASSERTION", "LICENSE.md", "inherited"),
    ]
    result_df = scan_licenses(files(spark, [(None, *case[:3]) for case in cases]))
    actual = rows(result_df.select("repo", "path", "license", "license_path", "basis"))
    assert actual == in_order((*case[:2], *case[3:]) for case in cases)
    assert_native_plan(result_df)


def test_detects_wrapped_notices_without_comment_markers(spark):
    code = "\n".join(f"total_{n} = count(items[{n}])" for n in range(200))
    prose = (
        "We walked to the harbour in the morning, and the boats had already left.\n"
        + generate_text(1, 2000)
    )
    contexts = [
        ("", ""),
        ('"""', f'"""\n{code}'),
        ("<!--\n", f"\n-->\n<p>{prose}</p>"),
        (f"{code}\n/*\n", f"\n*/\n{code}"),
        (f"{prose}\n\n", f"\n\n{prose}"),
        (f"{prose}\n", f"\n{prose}"),
    ]
    cases = []
    for (name, text), (prefix, suffix), width in product(
        STANDARD_TEXTS.items(), contexts, (40, 79)
    ):
        for variant, line_ending in (
            (text, "\n"),
            (re.sub(r"(?<=[.:])\s+(?=[A-Z])", "\n\n", text), "\r\n"),
        ):
            notice = f"Copyright 2020 Quill Ltd.\nAll rights reserved.\n{wrap_paragraphs(variant, width)}"
            cases.append((name, (prefix + notice + suffix).replace("\n", line_ending)))
    assert_licenses(spark, "a.txt", cases)


def test_detects_embedded_short_notices_and_ignores_unrelated_mentions(spark):
    cases = [
        (
            "MIT",
            format_as_comment_header(
                f"SPDX-License-Identifier: MIT\n{generate_text(1, 500)}"
            ),
        ),
        (
            "MIT",
            "Both the library and its scripts have been released under the MIT License.",
        ),
        (
            None,
            "You need permission to park here,\nand a driving license.\n\nThe warranty of the car\nhas run out.",
        ),
    ]
    assert_licenses(spark, "a.txt", cases)


def test_full_license_files_are_recognized_and_inherited(spark):
    assert all(
        len(FULL_TEXTS[name]) > 7000
        for name in STANDARD_TEXTS
        if re.search("GPL|MPL|Apache", name)
    )
    cases = [
        *FULL_TEXTS.items(),
        *(
            (name, text.split("END OF TERMS")[0])
            for name, text in FULL_TEXTS.items()
            if "END OF TERMS" in text
        ),
        ("LGPL-3.0", FULL_TEXTS["GPL-3.0"] + FULL_TEXTS["LGPL-3.0"]),
    ]
    records = [
        (doc_id, str(doc_id), *file)
        for doc_id, (_, text) in enumerate(cases)
        for file in (
            ("LICENSE", f"Copyright 2020 Quill Ltd.\n\n{wrap_paragraphs(text, 60)}"),
            ("src/a.c", "int x;"),
        )
    ]
    actual = rows(
        scan_licenses(files(spark, records)).select("doc_id", "license", "basis")
    )
    assert actual == [
        (n, name, basis)
        for n, (name, _) in enumerate(cases)
        for basis in ("inherited", "license_file")
    ]


def test_detects_full_license_embedded_in_regular_file(spark):
    cases = [
        (
            name,
            f"{generate_text(1, 500)}\n{wrap_paragraphs(text, 60)}\n{generate_text(2, 500)}",
        )
        for name, text in FULL_TEXTS.items()
    ]
    assert_licenses(spark, "README", cases)


def test_restricted_files_are_not_classified_as_permissive(spark):
    unknown_tags = "SSPL-1.0, BUSL-1.1, Proprietary, EPL-2.0, BSD-4-Clause, MIT-0, MIT AND SSPL-1.0".split(
        ", "
    )
    tags = {
        **dict.fromkeys(unknown_tags, "NOASSERTION"),
        "MPL-1.1": "MPL-1.1",
        "LGPL-2.0-or-later": "LGPL-2.0",
    }
    headers = {
        f"/* SPDX-License-Identifier: {tag} */": name for tag, name in tags.items()
    }
    headers |= {
        format_as_comment_header(
            FULL_TEXTS["MPL-1.1"].split("``The contents")[1][:480]
        ): "MPL-1.1",
        format_as_comment_header(
            re.sub("(?i)apache", "Quill", STANDARD_TEXTS["Apache-2.0"])
        ): "NOASSERTION",
        "# Made available under the terms of the Quill Source License 2.0.": "NOASSERTION",
        "# This code is licensed under the terms found in the\n# LICENSE file at the root of this tree.": "MIT",
    }
    license_filenames = [
        "LICENSE.GPL",
        "COPYING.GPLv3",
        "COPYING3",
        "GPL-LICENSE.txt",
        "licenses.md",
    ]
    records = [
        (n, "r", f"{n}.c", f"{header}\nint x;") for n, header in enumerate(headers)
    ]
    for doc_id, filename in enumerate(
        [*license_filenames, "check_license.py"], len(records)
    ):
        records += [
            (None, "r", f"{doc_id}/{filename}", FULL_TEXTS["GPL-3.0"]),
            (doc_id, "r", f"{doc_id}/a.c", "int x;"),
        ]
    result_df = scan_licenses(
        files(spark, [*records, (None, "r", "LICENSE", STANDARD_TEXTS["MIT"])])
    )
    actual = [
        name
        for _, name in rows(
            result_df.filter("doc_id IS NOT NULL").select("doc_id", "license")
        )
    ]
    assert actual == [*headers.values(), *["GPL-3.0"] * len(license_filenames), "MIT"]


def test_multi_license_file_uses_first_license_and_lists_all(spark):
    bundles = [
        ["BSD-3-Clause", "MIT", "GPL-3.0"],
        ["BSD-3-Clause", "Apache-2.0", "ISC"],
        ["Apache-2.0", "MIT"],
    ]
    texts = [
        "\n\nThis package also bundles Quill.\n".join(map(FULL_TEXTS.get, names))
        for names in bundles
    ]
    result_df = scan_licenses(
        files(spark, [(n, str(n), "LICENSE", text) for n, text in enumerate(texts)])
    )
    expected = [
        (doc_id, names[0], sorted(names)) for doc_id, names in enumerate(bundles)
    ]
    assert rows(result_df.select("doc_id", "license", "all_licenses")) == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(files(spark, []))) == []
