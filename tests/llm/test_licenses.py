import random
from pathlib import Path

import pytest

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, final_plan, run_sql, collect_tuples
from tidemill.llm import queries
from tidemill.llm.licenses import catalogue, scan_licenses

BSD_GRANT = "Redistribution and use in source and binary forms, with or\n * without modification:"
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above notice."
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above notice."
BSD_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
CASES = {
    f"(c) Mill. All rights reserved.\n * {BSD_GRANT}\n * {BSD_SOURCE_CLAUSE}\n * {BSD_BINARY_CLAUSE}\n * {BSD_ENDORSEMENT_CLAUSE}": [
        "BSD-3-Clause"
    ],
    f"{BSD_GRANT} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE}": ["BSD-2-Clause"],
    f"{BSD_BINARY_CLAUSE} {BSD_SOURCE_CLAUSE} {BSD_GRANT}": [],
    "# Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n#\n"
    "# The above copyright notice and this permission notice shall be\n# included.": [
        "MIT"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the LGPLv2.1.": ["LGPL-2.1-only"],
    "Released under GPLv3+": ["GPL-3.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "This form is subject to the terms of the Mozilla Public Licence, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
    "International License.": ["CC-BY-NC-SA-4.0"],
    "It is not licensed under the GPL. It is released under the MIT License.": ["MIT"],
    "// SPDX-License-Identifier: MIT\npragma solidity ^0.8.0;": ["MIT"],
    "Name: mill\nLicense: MIT\nAuthor: Ada": ["MIT"],
    '{"name": "mill", "license": "ISC", "main": "index.js"}': ["ISC"],
    "MIT License\nSee the file for details.": ["MIT"],
    "# The MIT License (MIT)\r\nCopyright (c) Mill. All rights reserved.": ["MIT"],
    "It is not licensed under the GPL, but is released under the MIT license": ["MIT"],
    "It is not licensed under the GPL or the LGPL but under the zlib licence.": [
        "Zlib"
    ],
    "The DNS software is distributed by ISC.": [],
    "The MIT License is short.": [],
    "She studied the MIT License and the GPL at MIT.": [],
    "Ports are provided by MIT researchers.": [],
    f"{random_text(1, 50_000)} ALL RIGHTS RESERVED": ["LicenseRef-All-Rights-Reserved"],
    "": [],
    None: [],
}
SAMPLE_LINES = {
    "Apache License, Version 2.0": "Apache-2.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "General Public License, version 3": "GPL-3.0-only",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "MIT License": "MIT",
}


def test_detects_licenses_from_ordered_sentences(spark):
    docs = documents(spark, CASES)
    actual = scan_licenses(docs.union(docs))
    assert_same_rows(
        actual.select("doc_id", "licenses"), [*enumerate(CASES.values())] * 2
    )
    assert actual.filter("doc_id = 2").first().unmatched_ids == [
        "bsd_binary",
        "bsd_source",
        "bsd_grant",
    ]
    assert not any(
        operator in final_plan(actual) for operator in ("Exchange", "Python", "Arrow")
    )


def test_detects_all_license_lines_in_sample_data(spark, tables):
    expected = [
        (
            doc_id,
            [license_id for line, license_id in SAMPLE_LINES.items() if line in text],
        )
        for doc_id, text in collect_tuples(
            run_sql(tables, "SELECT doc_id, text FROM documents")
        )
    ]
    assert_same_rows(
        queries.stated_licenses(spark, tables).select("doc_id", "licenses"), expected
    )


def test_full_license_texts_match_only_their_own_license(spark):
    license_dir = Path("/usr/share/common-licenses")
    license_by_file = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0")} | {
        "BSD": "BSD-3-Clause"
    }
    license_by_file |= {
        name: f"{name}.0-only" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    license_by_file |= {
        name: f"{name}-only" for name in ("LGPL-2.1", "GFDL-1.2", "GFDL-1.3")
    }
    if not all((license_dir / name).exists() for name in license_by_file):
        pytest.skip("This system does not ship the common licence texts.")
    actual = scan_licenses(
        documents(spark, [(license_dir / name).read_text() for name in license_by_file])
    )
    expected = [[license_id] for license_id in license_by_file.values()]
    assert [row.licenses for row in actual.orderBy("doc_id").collect()] == expected


def find_match_end(steps, sentence_ids, start):
    """Match a rule's steps from ``start`` and return the end index, or None if they don't match."""
    if not steps:
        return start
    if steps[0] == "...":
        max_gap = (sentence_ids[start:] + [None]).index(None)
        next_positions = range(start, start + max_gap + 1)
    else:
        next_positions = [start + 1] * (
            sentence_ids[start : start + 1] == [steps[0].rstrip("?")]
        )
        next_positions += [start] * steps[0].endswith("?")
    return next(
        filter(
            None,
            (find_match_end(steps[1:], sentence_ids, pos) for pos in next_positions),
        ),
        None,
    )


def test_scan_matches_reference_on_random_sentence_sequences(spark):
    sentences = {
        name: text
        for name, text in catalogue.SENTENCE_PATTERNS.items()
        if "(" not in text
    }
    sentences |= {
        "as_is": "The software is provided as is",
        "title_GPL-3.0-only": "GNU General Public License\nVersion 3, 29 June 2007",
        "under_MIT": "Released under the MIT License",
        "under_GPL-3.0-or-later": "Released under GPLv3+",
    }
    rng, texts, expected = random.Random(3), [], []
    rule_steps = [
        [step.rstrip("?") for step in rule.split()] for _, rule in catalogue.RULES
    ]
    rule_steps = [
        rule for rule in rule_steps if sum(step in sentences for step in rule) > 1
    ]
    for _ in range(300):
        sampled_steps = [
            step
            for rule in rng.sample(rule_steps, 3)
            for step in rule
            if rng.random() < 0.9
        ]
        sentence_ids = [
            step if step in sentences else rng.choice([*sentences])
            for step in sampled_steps
        ]
        texts.append(
            " ".join(f"{sentences[name].rstrip('$')}." for name in sentence_ids)
        )
        licenses = set()
        for license_id, rule in catalogue.RULES:
            for start in range(len(sentence_ids)):
                if end := find_match_end(rule.split(), sentence_ids, start):
                    sentence_ids[start:end] = [None] * (end - start)
                    licenses.add(license_id)
        expected.append(
            (len(expected), sorted(licenses), list(filter(None, sentence_ids)))
        )
    actual = scan_licenses(documents(spark, texts))
    assert_same_rows(actual.select("doc_id", "licenses", "unmatched_ids"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_licenses_in_readme_sections_package_classifiers_and_adjectives(spark):
    cases = {
        "This project is MIT licensed.": ["MIT"],
        "The tools are GPLv3-licensed, like the rest.": ["GPL-3.0-only"],
        "# Mill\n\nGrinds.\n\n## License\n\nMIT": ["MIT"],
        "Licence\n=======\n\nMIT © Ada Example\n\nThanks to all.": ["MIT"],
        "## License\n[Apache-2.0](LICENSE)\n": ["Apache-2.0"],
        "## License\n\nThe fonts are released under the SIL Open\nFont License 1.1.": [
            "OFL-1.1"
        ],
        "License :: OSI Approved :: MIT License": ["MIT"],
        "License :: OSI Approved :: Apache Software License": ["Apache"],
        "Made available under the terms of the Eclipse Public License v1.0": [
            "EPL-1.0"
        ],
        "Licensed under the EUPL": ["EUPL"],
        "SPDX-License-Identifier: Artistic-2.0 OR MPL-1.1": ["Artistic-2.0", "MPL-1.1"],
        "This project is not GPL or MIT licensed.": [],
        "MIT licensed the patent to a mill.": [],
        "## License\n\nMIT students need one to drive.": [],
    }
    actual = scan_licenses(documents(spark, cases)).orderBy("doc_id").collect()
    assert dict(zip(cases, (row.licenses for row in actual), strict=True)) == cases
