"""Licences in the words that projects use; all sentences are made up or are the usual headers."""

from tunestack.llm import license_scan

FREE = ("This {what} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {name} General Public\n * License as published by the Free Software "
        "Foundation; either\n * version {version} of the License, or (at your option) any later version.")
STATED = {
    "This project is released under the MIT License.": ["MIT"],
    "Licensed under the MIT license (see LICENSE).": ["MIT"],
    "Licensed under Apache 2.0.": ["Apache-2.0"],
    "The code in this folder is distributed under the terms of the\nApache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
    "Our tools are available under the GPLv3.": ["GPL-3.0-only"],
    "Released under the GNU General Public License v2 or later.": ["GPL-2.0-or-later"],
    "Published under the BSD 3-Clause license, see below": ["BSD-3-Clause"],
    FREE.format(what="library", name="Lesser", version="2.1"): ["LGPL-2.1-or-later"],
    FREE.format(what="program", name="Affero", version="3"): ["AGPL-3.0-or-later"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "To the extent possible under law, Jane Roe has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
    "                                 Apache License\n                           Version 2.0, January 2004": ["Apache-2.0"],
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["GPL-3.0-only"],
    "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
    "# SPDX-License-Identifier: ISC": ["ISC"],
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at the site.": ["EPL-2.0"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "Licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
}
TALK = ["We talked about the MIT license.", "Most projects are licensed under the MIT license.", "The Apache License 2.0 is popular.", "It is not released under the GPLv3.",
        "Software released under the MIT license is often reused.", "I would ask whether it is available under the BSD 3-Clause license.", "He came under the bridge.", ""]


def licenses_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licenses"] for r in sorted(license_scan.scan_licenses(rows).collect(), key=lambda r: r["doc_id"])]


def test_usual_wordings_are_found_and_talk_is_not(spark):
    around = "Some words before.\n\n{}\n\nAnd some behind."
    found = licenses_of(spark, [*STATED, *(around.format(s) for s in STATED), *TALK])
    assert dict(zip(STATED, found)) == STATED
    assert dict(zip(STATED, found[len(STATED):])) == STATED
    assert dict(zip(TALK, found[2 * len(STATED):])) == {t: [] for t in TALK}


def test_long_holder_names_do_not_change_the_licence(spark):
    holder = " ".join(f"holder{i}" for i in range(200))
    text = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of {holder} may be used to endorse or promote products derived from this software without specific prior written permission."""
    assert licenses_of(spark, [text]) == [["BSD-3-Clause"]]


def test_all_known_names_lead_to_rules():
    stated = {i for rule, _ in license_scan.RULES for i in rule.split()}
    assert set(license_scan.NAMES.values()) | set(license_scan.TAGS.values()) <= stated
