"""Licence statements in texts, recognised by their sentences.

A text is cut at line ends and sentence marks and normalised. A known licence
sentence is found where it begins and ends at such cuts; it may run across
others, since licences are wrapped, set in comments and hold marks like "v. 2.0"
themselves. A sentence that puts something under a licence is free in its
wording; the licences it names count, unless it only talks about them ("most
projects are", "if it were"). The identifiers found, in order, are then matched against an
ordered list of rules: the first rule that fits takes its identifiers out of
the sequence, so a long licence is reported once and not again for its parts.

All of it is one projection of built-in functions: no shuffle, and memory
for one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentences (lower case, anything but letters and digits as one blank) and their identifiers. A star stands for any name, up to 4000 letters.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MitNotice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "AsIs",
    "you may not use this file except in compliance with the license": "ApacheUse",
    "you may obtain a copy of the license at": "ApacheCopy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "ApacheAsIs",
    "see the license for the specific language governing permissions and limitations under the license": "ApacheSee",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "Gpl3OrLater",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "Gpl2OrLater",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3": "Gpl3Name",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2": "Gpl2Name",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "GplNoWarranty",
    "see the gnu general public license for more details": "GplSee",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "neither the name of * may be used to endorse or promote products derived from this software without specific prior written permission": "BsdEndorse",
    "neither the names of * may be used to endorse or promote products derived from this software without specific prior written permission": "BsdEndorse",
    "the name of * may not be used to endorse or promote products derived from this software without specific prior written permission": "BsdEndorse",
    "the names of * may not be used to endorse or promote products derived from this software without specific prior written permission": "BsdEndorse",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "BsdAdvert",
    "all advertising materials mentioning features or use of this software must display the following acknowledgment": "BsdAdvert",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "Mpl2Name",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version": "Lgpl21OrLater",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "Lgpl3OrLater",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "Lgpl3OrLater",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "Agpl3OrLater",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "ZlibGrant",
    "this is free and unencumbered software released into the public domain": "UnlicenseName",
    "to the extent possible under law * waived all copyright and related or neighboring rights to *": "Cc0Name",
    "apache license version 2 0 january 2004": "Apache2Name",
    "gnu general public license version 3 29 june 2007": "Gpl3Name",
    "gnu general public license version 2 june 1991": "Gpl2Name",
    "gnu lesser general public license version 3 29 june 2007": "Lgpl3Name",
    "gnu lesser general public license version 2 1 february 1999": "Lgpl21Name",
    "gnu affero general public license version 3 19 november 2007": "Agpl3Name",
    "mozilla public license version 2 0": "Mpl2Name",
    "all rights reserved": "AllRights",
}
#: Normalised names that stand in an SPDX-License-Identifier tag; a plus sign reads "or later".
TAGS = {
    "mit": "MitName",
    "apache 2 0": "Apache2Name",
    "bsd 4 clause": "Bsd4Name",
    "bsd 3 clause": "Bsd3Name",
    "bsd 2 clause": "Bsd2Name",
    "gpl 3 0 or later": "Gpl3OrLater",
    "gpl 2 0 or later": "Gpl2OrLater",
    "gpl 3 0 only": "Gpl3Name",
    "gpl 2 0 only": "Gpl2Name",
    "gpl 3 0": "Gpl3Name",
    "gpl 2 0": "Gpl2Name",
    "mpl 2 0": "Mpl2Name",
    "cc by nc 4 0": "CcByNc4Name",
    "cc by sa 4 0": "CcBySa4Name",
    "cc by 4 0": "CcBy4Name",
    "cc0 1 0": "Cc0Name",
    "isc": "IscName",
    "zlib": "ZlibName",
    "unlicense": "UnlicenseName",
    "epl 2 0": "Epl2Name",
    "epl 1 0": "Epl1Name",
    **{f"{family} {version} 0{suffix}".replace("2.1 0", "2 1"): f"{family.capitalize()}{version.replace('.', '')}{kind}"
       for family, version in (("lgpl", "2"), ("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3"))
       for suffix, kind in (("", "Name"), (" only", "Name"), (" or later", "OrLater"))},
}
_VERSION, _LATER = " ?(?:version |v ?)?", " or (?:later|newer|any later|at your option any later)(?: version)?"
#: What a sentence may call each licence, as patterns over normalised words; where one begins like another, the longer comes first.
NAMES = {
    **{f"(?:gnu )?(?:{long}|{short}){_VERSION}{version}{later}": f"{family}{number}{kind}"
       for family, long, short in (("Agpl", "affero general public license(?: agpl)?", "agpl"), ("Lgpl", "lesser general public license(?: lgpl)?", "lgpl"),
                                   ("Gpl", "general public license(?: gpl)?", "gpl"))
       for version, number in (("2 1", "21"), ("3(?: 0)?", "3"), ("2(?: 0)?", "2")) if family == "Lgpl" or number in ("3", "2" if family == "Gpl" else "3")
       for later, kind in ((_LATER, "OrLater"), ("", "Name"))},
    f"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?": "Apache2Name",
    "(?:bsd 4 clause|4 clause bsd|original bsd)": "Bsd4Name",
    "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)": "Bsd3Name",
    "(?:bsd 2 clause|2 clause bsd|simplified bsd)": "Bsd2Name",
    f"(?:mozilla public license|mpl){_VERSION}2(?: 0)?": "Mpl2Name",
    f"(?:eclipse public license|epl){_VERSION}2(?: 0)?": "Epl2Name",
    f"(?:eclipse public license|epl){_VERSION}1(?: 0)?": "Epl1Name",
    "(?:cc by nc|(?:creative commons )?attribution noncommercial) 4 0": "CcByNc4Name",
    "(?:cc by sa|(?:creative commons )?attribution sharealike) 4 0": "CcBySa4Name",
    "(?:cc by|(?:creative commons )?attribution) 4 0": "CcBy4Name",
    "(?:cc0|creative commons zero)(?: 1 0)?": "Cc0Name",
    "(?:mit|expat)": "MitName",
    "isc": "IscName",
    "zlib": "ZlibName",
    "unlicense": "UnlicenseName",
}
#: A sentence that puts something under licences: free words, what is done, the names, and what may follow them.
UNDER = "(?:licensed|released|distributed|available|published|provided|covered|shared|offered|licence|license) under "
LINKED = "(?: and| or| either| both| of| the| a| an| terms| conditions| license| international| at your option)* "
BEHIND = "(?: license| licenses| international| unported| public| the license| at your option)*(?: (?:see|as|with|which|for|found|in|copyright|a copy|details|by) [a-z0-9 ]+?)?"
#: Words of sentences that talk about licences instead.
TALK = r"\b(?:not|never|no|if|whether|unless|could|should|would|might|were|many|most|some|other|others|often|usually|why|how|what|projects)\b"
#: Licences by the identifiers that state them, the most telling rules first.
RULES = (
    ("MitGrant MitNotice AsIs", "MIT"),
    ("MitGrant MitNotice", "MIT"),
    ("MitName", "MIT"),
    ("Apache2Name ApacheUse ApacheCopy ApacheAsIs ApacheSee", "Apache-2.0"),
    ("Apache2Name ApacheUse", "Apache-2.0"),
    ("Apache2Name", "Apache-2.0"),
    ("Gpl3OrLater GplNoWarranty GplSee", "GPL-3.0-or-later"),
    ("Gpl2OrLater GplNoWarranty GplSee", "GPL-2.0-or-later"),
    ("Gpl3OrLater", "GPL-3.0-or-later"),
    ("Gpl2OrLater", "GPL-2.0-or-later"),
    ("Gpl3Name", "GPL-3.0-only"),
    ("Gpl2Name", "GPL-2.0-only"),
    ("BsdGrant BsdSource BsdBinary BsdAdvert BsdEndorse", "BSD-4-Clause"),
    ("BsdGrant BsdSource BsdBinary BsdEndorse", "BSD-3-Clause"),
    ("BsdGrant BsdSource BsdBinary", "BSD-2-Clause"),
    ("Bsd4Name", "BSD-4-Clause"),
    ("Bsd3Name", "BSD-3-Clause"),
    ("Bsd2Name", "BSD-2-Clause"),
    ("Mpl2Name", "MPL-2.0"),
    ("Agpl3OrLater GplNoWarranty", "AGPL-3.0-or-later"),
    ("Agpl3OrLater", "AGPL-3.0-or-later"),
    ("Agpl3Name", "AGPL-3.0-only"),
    ("Lgpl3OrLater GplNoWarranty", "LGPL-3.0-or-later"),
    ("Lgpl21OrLater GplNoWarranty", "LGPL-2.1-or-later"),
    ("Lgpl3OrLater", "LGPL-3.0-or-later"),
    ("Lgpl21OrLater", "LGPL-2.1-or-later"),
    ("Lgpl3Name", "LGPL-3.0-only"),
    ("Lgpl21Name", "LGPL-2.1-only"),
    ("Lgpl2OrLater", "LGPL-2.0-or-later"),
    ("Lgpl2Name", "LGPL-2.0-only"),
    ("Epl2Name", "EPL-2.0"),
    ("Epl1Name", "EPL-1.0"),
    ("IscGrant", "ISC"),
    ("IscName", "ISC"),
    ("ZlibGrant", "Zlib"),
    ("ZlibName", "Zlib"),
    ("UnlicenseName", "Unlicense"),
    ("Cc0Name", "CC0-1.0"),
    ("CcByNc4Name", "CC-BY-NC-4.0"),
    ("CcBySa4Name", "CC-BY-SA-4.0"),
    ("CcBy4Name", "CC-BY-4.0"),
    ("AllRights", "all-rights-reserved"),
)
STOP = r"[.:;!?](?=\s|$)"
TAG = "spdx license identifier"
WORDS = r"[a-z0-9 \n]{1,4000}?"


def _across_lines(words: str) -> str:
    """A pattern over words that also matches where a line ends between them."""
    return words.replace(" ", r"[ \n]")


def _statement(names: dict[str, str]) -> str:
    """Matches a sentence, from its last line begun before "under", that puts something under one or more of the named licences."""
    name = f"(?:{'|'.join(names)})"
    return "(?:[a-z0-9]+ ){0,12}?" + _across_lines(f"{UNDER}(?:(?:the|a|an|terms|conditions|and|of|either|both|gnu|version) ){{0,7}}{name}(?:{LINKED}{name}){{0,5}}{BEHIND}")


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES, tags: dict[str, str] = TAGS, names: dict[str, str] = NAMES) -> Column:
    """Identifiers of the known sentences, of the licences that others put something under, and of tags, in order."""
    known = F.create_map(*[F.lit(x) for pair in (sentences | tags).items() for x in pair])
    found = F.regexp_extract_all(_cut(text), F.lit(_pattern(sentences, tags, names)), F.lit(0))
    flat = F.transform(found, lambda s: F.translate(s, "\n", " "))
    plain = F.transform(flat, lambda s: F.struct(s.alias("whole"), F.regexp_replace(s, rf"^(?:{TAG}| or| and| with|[a-z0-9]) ", "").alias("own")))
    open_ones = [(f"^{s.replace('*', WORDS)}$", i) for s, i in sentences.items() if "*" in s]
    any_name = F.lit(f"\\b(?:{'|'.join(names)})\\b")

    def called(name: Column) -> Column:
        return F.coalesce(*[F.when(name.rlike(f"^{pattern}$"), F.lit(i)) for pattern, i in names.items()])

    def named(s: Column) -> Column:
        one = F.coalesce(F.try_element_at(known, s["own"]), *[F.when(s["own"].rlike(pattern), F.lit(i)) for pattern, i in open_ones])
        # Names count behind "under" only; what is in front of it is the subject.
        behind = F.regexp_extract_all(F.regexp_replace(s["whole"], f"^.*?{UNDER}", ""), any_name, F.lit(0))
        return (F.when(one.isNotNull(), F.array(one)).when(s["whole"].contains(" under ") & ~s["whole"].rlike(TALK) | s["whole"].rlike(f"^{UNDER}"),
                                                           F.transform(behind, called)).otherwise(F.array().cast("array<string>")))

    return F.filter(F.flatten(F.transform(plain, named)), lambda i: i.isNotNull())


def _cut(text: Column) -> Column:
    """Lower-case words with one blank between them, and one line end for any number of line ends and sentence marks."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit("0+"), F.lit("0 or later")), F.lit("\n")), STOP, "\n")
    return F.regexp_replace(F.regexp_replace(lines, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")


def _pattern(sentences: dict[str, str], tags: dict[str, str], names: dict[str, str]) -> str:
    """Matches a known sentence or a statement between two cuts, with or without a list mark, or one name after another in a tag."""
    longest_first = [sorted(names, key=len, reverse=True) for names in (sentences, tags)]
    sentence, tag = ("|".join(_across_lines(s).replace("*", WORDS) for s in own) for own in longest_first)
    start = _across_lines(TAG)
    return rf"(?dm)^(?:[a-z0-9] )?(?:{sentence})$|^{_statement(names)}$|(?:^{start}[ \n]|\G (?:or|and|with) )(?:{tag}|[a-z0-9 ]+?)(?=$| (?:or|and|with) )"


def match_rules(ids: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Licences stated by a sequence of identifiers: each rule in turn takes what it matches out of the sequence.

    Each identifier has a blank of its own on both sides, so that a licence
    stated twice in a row is taken out twice.
    """
    ordered = F.array(*[F.struct(F.lit(f" {r.replace(' ', '  ')} ").alias("ids"), F.lit(name).alias("licence")) for r, name in rules])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))
    taken = F.aggregate(ordered, start, lambda acc, rule: F.when(
        F.contains(acc["left"], rule["ids"]),
        F.struct(F.replace(acc["left"], rule["ids"], F.lit(" | ")).alias("left"), F.array_union(acc["found"], F.array(rule["licence"])).alias("found"))
    ).otherwise(acc))
    return F.when(F.size(ids) > 0, taken["found"]).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, sentence_ids and licenses (in the order of the rules) of each document.

    Both lists are empty for a null or empty text and for one that states no
    licence. Repeated rows stay.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), sentence_ids(F.coalesce(docs[text_col], F.lit(""))).alias("sentence_ids"))
    return rows.select("doc_id", "sentence_ids", match_rules(F.col("sentence_ids")).alias("licenses"))
