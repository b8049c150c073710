"""License notices in texts, by signature rules on their words.

Rules are grouped by a keyword; a text without the keyword never meets the
group's expressions.  A detection inside a stronger or equal one is
suppressed, so a full title is not also reported as the shorter name it contains.
"""

import json
import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

LICENSE = "licen[cs]e"
VERSION = "  (?:version  )?v?"
#: Named licenses: keyword, title as words, label, and the versions a notice may name.
TITLES = (
    ("gnu", f"gnu  general  public  {LICENSE}", "gpl", ("1.0", "2.0", "3.0")),
    ("gnu", f"gnu  (?:lesser|library)  general  public  {LICENSE}", "lgpl", ("2.0", "2.1", "3.0")),
    ("gnu", f"gnu  affero  general  public  {LICENSE}", "agpl", ("1.0", "3.0")),
    ("gnu", f"gnu  free  documentation  {LICENSE}", "gfdl", ("1.1", "1.2", "1.3")),
    ("gpl", "gpl", "gpl", ("1.0", "2.0", "3.0")),
    ("gpl", "lgpl", "lgpl", ("2.0", "2.1", "3.0")),
    ("gpl", "agpl", "agpl", ("1.0", "3.0")),
    ("apache", f"apache  (?:software  )?{LICENSE}", "apache", ("1.0", "1.1", "2.0")),
    ("mozilla", f"mozilla  public  {LICENSE}", "mpl", ("1.0", "1.1", "2.0")),
    ("eclipse", f"eclipse  public  {LICENSE}", "epl", ("1.0", "2.0")),
    ("european", f"european  union  public  {LICENSE}", "eupl", ("1.0", "1.1", "1.2")),
    ("common", f"common  development  and  distribution  {LICENSE}", "cddl", ("1.0", "1.1")),
    ("boost", f"boost  software  {LICENSE}", "bsl", ("1.0",)),
    ("artistic", f"artistic  {LICENSE}", "artistic", ("1.0", "2.0")),
    ("academic", f"academic  free  {LICENSE}", "afl", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("open", f"open  software  {LICENSE}", "osl", ("1.0", "2.0", "2.1", "3.0")),
    ("microsoft", f"microsoft  (?:public|reciprocal)  {LICENSE}", "ms-pl", ()),
    ("python", f"python  software  foundation  {LICENSE}", "psf", ("2.0",)),
    ("mit", f"mit  {LICENSE}", "mit", ()),
    ("isc", f"isc  {LICENSE}", "isc", ()),
    ("zlib", f"zlib  {LICENSE}", "zlib", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("bsd", f"bsd  {LICENSE}", "bsd", ()),
    ("bsd", f"(?:(?:2|two)  clause|simplified)  bsd(?:  {LICENSE})?", "bsd-2-clause", ()),
    ("bsd", f"(?:(?:3|three)  clause|new|revised|modified)  bsd(?:  {LICENSE})?", "bsd-3-clause", ()),
    ("bsd", f"(?:(?:4|four)  clause|original)  bsd(?:  {LICENSE})?", "bsd-4-clause", ()),
    ("bsd", f"bsd(?:  {LICENSE})?  (?:2|two)  clause(?:  {LICENSE})?", "bsd-2-clause", ()),
    ("bsd", f"bsd(?:  {LICENSE})?  (?:3|three)  clause(?:  {LICENSE})?", "bsd-3-clause", ()),
    ("bsd", f"bsd(?:  {LICENSE})?  (?:4|four)  clause(?:  {LICENSE})?", "bsd-4-clause", ()),
)
#: Creative Commons terms: abbreviation and title; each in every version.
COMMONS = (
    ("by", "attribution"),
    ("by  sa", "attribution  share  ?alike"),
    ("by  nc", "attribution  non  ?commercial"),
    ("by  nd", "attribution  no  ?derivatives"),
    ("by  nc  sa", "attribution  non  ?commercial  share  ?alike"),
    ("by  nc  nd", "attribution  non  ?commercial  no  ?derivatives"),
)
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Sentences of licenses and notices, with the license that they show; between single blanks, without punctuation.
SENTENCES = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("to deal in the software without restriction including without limitation the rights to use copy modify", "mit"),
    ("the above copyright notice and this permission notice shall be included in all copies or substantial portions", "mit"),
    ("except as contained in this notice the name .{1,80} shall not be used in advertising or otherwise to promote the sale", "x11"),
    ("the software shall be used for good not evil", "json"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("permission to use copy modify and distribute this software and its documentation for any purpose and without fee", "hpnd"),
    ("for any purpose without fee and without a written agreement is hereby granted", "postgresql"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("redistributions of source code must retain the above copyright notice", "bsd"),
    ("redistributions in binary form must reproduce the above copyright notice", "bsd"),
    ("neither the names? of .{1,120} nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
    ("all advertising materials mentioning features or use of this software must display", "bsd-4-clause"),
    ("you may not use this file except in compliance with the license", "apache-2.0"),
    ("you may obtain a copy of the license at https? www apache org licenses license 2 0", "apache-2.0"),
    ("unless required by applicable law or agreed to in writing software distributed under the license", "apache-2.0"),
    ("this product includes software developed by the apache (?:software foundation|group)", "apache-1.1"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", "lgpl"),
    ("you can redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("you should have received a copy of the gnu general public license", "gpl"),
    ("you should have received a copy of the gnu (?:lesser|library) general public license", "lgpl"),
    ("you should have received a copy of the gnu affero general public license", "agpl"),
    ("the licenses for most software are designed to take away your freedom to share and change it", "gpl"),
    ("permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "gfdl"),
    ("with no invariant sections no front cover texts and no back cover texts", "gfdl"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("if a copy of the mpl was not distributed with this file you can obtain one at", "mpl-2.0"),
    ("the contents of this file are subject to the mozilla public license version 1 1", "mpl-1.1"),
    ("the contents of this file are subject to the netscape public license", "npl"),
    ("the accompanying materials are made available under the terms of the eclipse public license", "epl"),
    ("the contents of this file are subject to the terms of the common development and distribution license", "cddl"),
    ("licensed under the eupl", "eupl"),
    ("in no event will the authors be held liable for any damages arising from the use of this software", "zlib"),
    ("the origin of this software must not be misrepresented", "zlib"),
    ("altered source versions must be plainly marked as such", "zlib"),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", "bsl-1.0"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("anyone is free to copy modify publish use compile sell or distribute this software", "unlicense"),
    ("everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed", "wtfpl"),
    ("do what the fuck you want to public license", "wtfpl"),
    ("you can do whatever you want with this stuff if we meet some day", "beerware"),
    ("redistribute it and or modify it under the same terms as perl itself", "artistic"),
    ("psf hereby grants licensee a nonexclusive royalty free world wide license", "psf-2.0"),
    ("this product includes php software freely available", "php-3.01"),
    ("this product includes software developed by the openssl project", "openssl"),
    ("this font software is licensed under the sil open font license", "ofl-1.1"),
    ("sil open font license", "ofl"),
    ("university of illinois ncsa open source license", "ncsa"),
    ("unicode inc license agreement", "unicode"),
    ("server side public license", "sspl-1.0"),
    ("business source license", "busl-1.1"),
    ("elastic license(?: v?2 0)?", "elastic-2.0"),
    ("commons clause license condition", "commons-clause"),
    ("open database license", "odbl-1.0"),
    ("open data commons public domain dedication and license", "pddl-1.0"),
    ("open data commons attribution license", "odc-by-1.0"),
    ("contains public sector information licensed under the open government licence", "ogl-uk"),
    ("has waived all copyright and related or neighboring rights", "cc0-1.0"),
    ("except where otherwise noted content on this (?:site|wiki|page) is licensed under a creative commons", "cc"),
    ("dieses werk ist lizenziert unter einer creative commons", "cc"),
    ("mise à disposition selon les termes de la licence creative commons", "cc"),
    ("esta obra está bajo una licencia (?:de )?creative commons", "cc"),
    ("(?:released|dedicated|placed) (?:in|into|to) the public domain", "public-domain"),
    ("this work is in the public domain", "public-domain"),
    ("all rights reserved", "proprietary"),
    ("alle rechte vorbehalten", "proprietary"),
    ("tous droits réservés", "proprietary"),
    ("todos los derechos reservados", "proprietary"),
    ("tutti i diritti riservati", "proprietary"),
    ("unauthorized copying of this file via any medium is strictly prohibited", "proprietary"),
    ("no part of this (?:book|publication|work|document) may be reproduced", "proprietary"),
    ("proprietary and confidential", "proprietary"),
    ("confidential and proprietary", "proprietary"),
    ("may not be copied (?:reproduced )?(?:distributed )?or disclosed without (?:the )?(?:prior )?written (?:permission|consent)", "proprietary"),
)
#: Each sentence holds one of these; the first that it holds is its keyword.
SENTENCE_KEYWORDS = (
    "permi", "redistribut", "licen", "copyright", "rights", "software", "mpl", "eupl", "public  domain", "invariant", "misrepresented",
    "altered", "this  stuff", "perl", "advertising", "contributors", "rechte", "droits", "derechos", "diritti", "unauthorized", "reproduced", "proprietary", "agreement", "lizenziert",
)
#: What stands before an SPDX identifier, and before a later one of a list.
SPDX = f"spdx  {LICENSE}  identifier  "
SPDX_LISTED = f"{SPDX}[a-z0-9 ]{{1,100}}  (?:or|and)  "
#: Longer than any notice; what is read before and after each section of a text.
MARGIN = 1000
#: How sure a rule of each priority is.
CONFIDENCE = {3: 1.0, 2: 0.9, 1: 0.6}


def signature_rules() -> list[tuple[str, int, str, str]]:
    """(keyword, priority, expression, label) of every rule, strongest first.

    Expressions read words that stand between single blanks on both sides, so
    two blanks separate neighbours.  A title with a version outranks one without.
    Every label also counts as an SPDX identifier.
    """
    rules = []
    for sentence, label in SENTENCES:
        spaced = sentence.replace(" ", "  ")
        rules.append((next(keyword for keyword in SENTENCE_KEYWORDS if keyword in re.sub(r"\([^)]*\)\?", "", spaced)), 3, spaced, label))
    for keyword, title, label, versions in TITLES:
        rules.append((keyword, 1, title, label))
        for version in versions:
            major, minor = version.split(".")
            numbered = f"{title}{VERSION}{major}" + (f"(?:  {minor})?" if minor == "0" else f"  {minor}")
            rules.append((keyword, 2, numbered, f"{label}-{version}"))
            rules.append((keyword, 3, f"{numbered}  or  (?:at  your  option  )?(?:any  )?later", f"{label}-{version}-or-later"))
    for (short, title), version in product(COMMONS, COMMONS_VERSIONS):
        label, number = f"cc-{short.replace('  ', '-')}-{version}", version.replace(".", "  ")
        rules.append(("cc", 2, f"cc  {short}  {number}", label))
        rules.append(("creative", 2, f"creative  commons  {title}(?:  {LICENSE})?{VERSION}{number}", label))
    rules += [("cc", 1, f"cc  {short}", f"cc-{short.replace('  ', '-')}") for short, _ in COMMONS]
    rules += [("cc0", 2, "cc0(?:  1  0)?", "cc0-1.0"), ("creative", 1, "creative  commons", "cc")]
    for label in dict.fromkeys(label for *_, label in rules):
        identifier = re.sub("[-.]", "  ", label)
        rules += [("spdx", 3, SPDX + identifier, label), ("spdx", 3, f"{identifier}(?<={SPDX_LISTED}{identifier})", label)]
    return sorted(rules, key=lambda rule: -rule[1])


def _rule_groups() -> Column:
    """The rules as a constant: an array of (keyword, rules).  One literal keeps the plan small."""
    groups: dict[str, list[dict]] = {}
    for keyword, priority, expression, label in signature_rules():
        groups.setdefault(keyword, []).append({"priority": priority, "expression": f" {expression} ", "label": label})
    rule = "struct<priority:int,expression:string,label:string>"
    constant = json.dumps([{"keyword": k, "rules": rules} for k, rules in groups.items()])
    return F.from_json(F.lit(constant), f"array<struct<keyword:string,rules:array<{rule}>>>")


def _places(text: Column, rule: Column) -> Column:
    """(start, before_end, weaker, label) of each match of ``rule``; the middle two sort longer and stronger ones first."""
    matches, gaps = F.regexp_extract_all(text, rule["expression"], F.lit(0)), F.split(text, rule["expression"], -1)

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), (-end).alias("before_end"), (-rule["priority"]).alias("weaker"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.array_append(done["places"], found).alias("places"))

    kind = "array<struct<start:int,before_end:int,weaker:int,label:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("places"))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, begin, place)["places"]).otherwise(F.array().cast(kind))


def _kept(places: Column, first: Column, behind: Column) -> Column:
    """(labels, strongest) of the places that start from ``first`` on and before ``behind`` and lie in no other of the same or a higher priority."""

    def step(done: Column, place: Column) -> Column:
        end, priority = -place["before_end"], -place["weaker"]
        inside = F.greatest(*(F.when(priority <= p, done[f"end_{p}"]).otherwise(-1) for p in CONFIDENCE)) >= end
        inside |= (place["start"] < first) | (place["start"] >= behind)
        ends = (F.when(priority == p, F.greatest(done[f"end_{p}"], end)).otherwise(done[f"end_{p}"]).alias(f"end_{p}") for p in CONFIDENCE)
        labels = F.when(inside, done["labels"]).otherwise(F.array_union(done["labels"], F.array(place["label"])))
        return F.struct(*ends, labels.alias("labels"), F.when(inside, done["strongest"]).otherwise(F.greatest(done["strongest"], priority)).alias("strongest"))

    none = F.struct(*(F.lit(-1).alias(f"end_{p}") for p in CONFIDENCE), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("strongest"))
    return F.aggregate(F.array_sort(places), none, step)


def _rules_found(text: Column, section: int) -> Column:
    """(labels, strongest) of the signature rules in a text, read in sections so that the work grows with the text alone."""

    def found_in(number: Column) -> Column:
        first = F.least(number * section, F.lit(MARGIN))
        part = F.substring(text, number * section - first + 1, first + section + MARGIN)
        rules = lambda part: F.flatten(F.transform(F.filter(_rule_groups(), lambda g: part.contains(g["keyword"])), lambda g: g["rules"]))
        places = lambda part: F.flatten(F.transform(rules(part), lambda rule: _places(part, rule)))
        return F.transform(F.array(part), lambda part: _kept(places(part), first, first + section))[0]

    found = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / section).cast("int")), found_in)
    return F.struct(F.flatten(found["labels"]).alias("labels"), F.array_max(found["strongest"]).alias("strongest"))


def _words_in(spaced: Column) -> Column:
    """How many words ``spaced`` has; each stands between blanks of its own."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, section_chars: int = 10_000) -> DataFrame:
    """License phrases and notices in each row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case.  Returns doc_id, n_words, n_base (places of ``phrases``),
    first_word and last_word (their least and largest start, or null),
    base_labels, labels (with those of the signature rules) and score, the
    confidence of the strongest rule that fits.  A null text has no words.
    ``section_chars`` bounds how much of a text is held against the rules at
    once; results don't depend on it.
    Repeated rows give a row each.
    """
    phrases = phrases or PHRASES
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce("text", F.lit("")), upper, upper.lower())
    apart = F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  ")
    spaced = F.concat(F.lit(" "), F.trim(apart), F.lit(" "))
    read = docs.select("doc_id", F.when(spaced == "  ", "").otherwise(spaced).alias("spaced"))
    text, found = F.col("spaced"), []
    for phrase, label in phrases.items():
        words = phrase.split()
        wanted = f" {'  '.join(words)} "
        count = (F.length(text) - F.length(F.replace(text, F.lit(wanted), F.lit("")))) / len(wanted)
        first = _words_in(F.substring_index(text, wanted, 1))
        last = _words_in(text) - _words_in(F.substring_index(text, wanted, -1)) - len(words)
        place = F.struct(F.lit(label).alias("label"), count.cast("long").alias("n"), first.alias("first"), last.alias("last"))
        found.append(F.when(text.contains(wanted), place))
    any_keyword = "|".join(dict.fromkeys(keyword for keyword, *_ in signature_rules()))
    scanned = read.select("doc_id", _words_in(text).alias("n_words"), F.array_compact(F.array(*found)).alias("base"), F.when(text.rlike(any_keyword), _rules_found(text, section_chars)).alias("rules"))
    base = F.col("base")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    confidence = F.element_at(F.create_map(*(F.lit(x) for p in CONFIDENCE.items() for x in p)), F.col("rules.strongest"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.aggregate(base, F.lit(0).cast("long"), lambda n, b: n + b["n"]).alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["last"]).alias("last_word"),
        joined(base["label"]).alias("base_labels"),
        joined(F.concat(base["label"], F.coalesce("rules.labels", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce(confidence, F.lit(0.0)), F.when(F.size(base) > 0, CONFIDENCE[1]).otherwise(0.0)).alias("score"),
    )
