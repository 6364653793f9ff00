"""License scan: ordered signature rules over the words of a text.

A cheap test for words that start with a keyword of the rules decides whether a text is
looked at further. Its words are then joined by single spaces, so that rules need not care about
line breaks and punctuation, and each rule whose keyword occurs is matched. Rules know
licenses by name, by the phrases that refer to a name, and by sentences of their texts. Where
detections overlap, one that lies inside a detection of higher priority, or inside a
longer one of equal priority, is dropped: "GNU Lesser General Public License" is not
also reported as the plain GPL.
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are counted wherever their words stand side by side, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keyword that must start a word, names of the license as patterns over spaced words.
LICENSES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"zero clause bsd(?: licen[cs]e)?"),
    ("afl", "academic free", r"academic free licen[cs]e(?: v(?:ersion )?[123](?: [012])?)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version 3)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl ?v?3?(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e(?: version)? 1 1|apache 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[cs]e(?: version)? 2(?: 0)?|apache 2(?: 0)?(?: licen[cs]e)?"),
    ("apsl", "apple public", r"apple public source licen[cs]e(?: [12] [012])?"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e(?: [12] 0)?|artistic [12] 0"),
    ("beerware", "beerware", r"beerware licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e(?: version)?(?: 1 0)?"),
    ("boost", "bsl", r"bsl 1 0"),
    ("bsd", "bsd", r"(?:the )?bsd(?: style)? licen[cs]e"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd lic", r"freebsd licen[cs]e"),
    ("bsd-2-clause", "simplified bsd", r"simplified bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?|bsd 4 clause(?: licen[cs]e)?"),
    ("busl", "business source", r"business source licen[cs]e(?: 1 1)?"),
    ("busl", "busl", r"busl 1 1"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", r"creative commons (?:cc )?(?:zero|public domain dedication)"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: licen[cs]e)?(?: [12] [01])?"),
    ("cpl", "common public", r"common public licen[cs]e(?: version)?(?: 1 0)?"),
    ("ecl", "educational community", r"educational community licen[cs]e(?: version)?(?: [12] 0)?"),
    ("elastic", "elastic lic", r"elastic licen[cs]e(?: 2 0)?"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e(?: version)?(?: v)?(?: [12] 0)?"),
    ("epl", "epl", r"epl [12] 0"),
    ("eupl", "european union", r"european union public licen[cs]e(?: version)?(?: 1 [012])?"),
    ("eupl", "eupl", r"eupl(?: v?1 [012])?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: 1 [123])?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e(?: version)?(?: 1 [123])?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", "general public", r"gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general public", r"gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?(?: only| or later)?"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("isc", "isc", r"(?:the )?isc licen[cs]e|(?<=identifier )isc"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e(?: version [23](?: [01])?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?v?[23]?(?: [01])?(?: only| or later)?"),
    ("lgpl", "library general", r"gnu library general public licen[cs]e(?: version 2)?"),
    ("libpng", "libpng", r"libpng licen[cs]e(?: version 2)?"),
    ("lppl", "latex project", r"latex project public licen[cs]e(?: version)?(?: 1 [0-3])?"),
    ("mit", "mit lic", r"mit licen[cs]e"),
    ("mit", "mit x11", r"mit x11(?: licen[cs]e)?"),
    ("mit", "expat lic", r"expat licen[cs]e"),
    ("mit", "identifier", r"(?<=identifier )mit|(?<=identifier [a-z0-9 ]{1,80} (?:or|and) )mit"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e(?: version)?(?: v)?(?: [12] [01])?"),
    ("mpl", "mpl", r"mpl [12] [01]"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("ms-rl", "ms rl", r"ms rl"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odbl", "open database", r"open database licen[cs]e(?: odbl)?(?: 1 0)?"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e(?: 1 0)?"),
    ("ofl", "ofl 1", r"ofl 1 [01]"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e(?: version)?(?: 1 [01])?"),
    ("openrail", "openrail", r"(?:bigscience |creativeml )?openrail(?: m)?(?: licen[cs]e)?"),
    ("openssl", "openssl lic", r"openssl licen[cs]e"),
    ("osl", "open software", r"open software licen[cs]e(?: v(?:ersion )?[123](?: [01])?)?"),
    ("php", "php lic", r"php licen[cs]e(?: version)?(?: 3 0[01]?)?"),
    ("postgresql", "postgresql lic", r"postgresql licen[cs]e"),
    ("psf", "psf lic", r"psf licen[cs]e"),
    ("psf", "python software", r"python software foundation licen[cs]e(?: version)?(?: 2)?"),
    ("qpl", "q public", r"q public licen[cs]e(?: version)?(?: 1 0)?"),
    ("ruby", "ruby lic", r"ruby licen[cs]e"),
    ("sspl", "server side", r"server side public licen[cs]e(?: version)?(?: 1)?"),
    ("unicode", "unicode lic", r"unicode licen[cs]e(?: v3| agreement)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e(?: version)?(?: v?1 0)?"),
    ("vim", "vim lic", r"vim licen[cs]e"),
    ("w3c", "w3c software", r"w3c software(?: notice and)?(?: and document)? licen[cs]e"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl(?: version 2)?"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)? licen[cs]e"),
    ("zpl", "zope public", r"zope public licen[cs]e(?: version)?(?: 2 [01])?"),
]

# label, keyword, sentence that stands in the license's own text or in the notice it asks for.
SENTENCES = [
    ("0bsd", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("agpl", "interacting with it", r"interacting with it remotely through a computer network"),
    ("apache-2.0", "you may not use this file", r"you may not use this file except in compliance with the licen[cs]e"),
    ("artistic", "the copyright holder maintains", r"the copyright holder maintains some semblance of artistic control"),
    ("beerware", "you can buy me a beer", r"you can buy me a beer in return"),
    ("boost", "permission is hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?"),
    ("bsd-3-clause", "neither the name", r"neither the names? of (?:[^ ]+ ){1,15}(?:nor the names of (?:its|other|the) contributors )?may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("cc0", "waives all", r"waives all copyright and related or neighboring rights"),
    ("gfdl", "permission is granted to copy", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e"),
    ("gpl", "everyone is permitted", r"everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document but changing it is not allowed"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e(?: v(?:ersion)? 2 0)?"),
    ("ncsa", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("ofl", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl", "this font software", r"this font software is licen[cs]ed under"),
    ("unlicense", "this is free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("zlib", "the origin of this software", r"the origin of this software must not be misrepresented"),
]

# How a text refers to a license: pattern around its name, priority, confidence.
REFERENCES = [
    (r"spdx license identifier {}", 5, 1.0),
    (r"licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{}", 4, 0.95),
    (r"(?:released|distributed|published|available|made available) under (?:the )?(?:terms of (?:the )?)?{}", 4, 0.95),
    (r"under the terms (?:and conditions )?of (?:the )?{}", 3, 0.9),
    (r"(?:subject|according|pursuant) to (?:the )?(?:terms of (?:the )?)?{}", 3, 0.9),
    (r"(?:see|read) (?:the )?{}(?: for (?:more )?details)?", 2, 0.8),
    (r"(?:a )?copy of (?:the )?{}", 2, 0.8),
    (r"licen[cs]e (?:is )?(?:the )?{}", 2, 0.8),
]
# The name on its own.
NAMED = ("{}", 1, 0.6)

# Runs of characters that are in no word may stand between the words of a keyword.
# Every base phrase holds a keyword too.
KEYWORDS = sorted({keyword for _, keyword, _ in [*LICENSES, *SENTENCES]})
# Keywords are grouped by first letter, so that most words are ruled out by one comparison each.
_TAILS = {first: "|".join(keyword[1:] for keyword in group) for first, group in groupby(KEYWORDS, key=lambda keyword: keyword[0])}
VOCABULARY = rf"(?i)(?<!{WORD})(?:{'|'.join(f'{first}(?:{tails})' for first, tails in _TAILS.items())})".replace(" ", WORD.replace("[", "[^") + "++")


def signature_rules() -> dict[tuple[str, str], list[tuple[str, str, int, float]]]:
    """(keyword, pattern) -> (label, pattern, priority, confidence) of each rule that both must let through."""
    whole = lambda pattern: rf"(?<= )(?:{pattern})(?= )"
    named = {
        (keyword, whole(names)): [(label, whole(form.format(f"(?:{names})")), priority, confidence) for form, priority, confidence in [*REFERENCES, NAMED]]
        for label, keyword, names in LICENSES
    }
    return named | {(keyword, whole(sentence)): [(label, whole(sentence), 4, 1.0)] for label, keyword, sentence in SENTENCES}


def _rules_for(text: Column) -> Column:
    """The rules whose keyword and name occur in the text."""
    fields = ("label", "pattern", "priority", "confidence")
    groups = [
        {"keyword": f" {keyword}", "name": name, "rules": [dict(zip(fields, rule)) for rule in rules]}
        for (keyword, name), rules in signature_rules().items()
    ]
    # One constant; hundreds of expressions would take the planner minutes.
    groups = F.from_json(F.lit(json.dumps(groups)), "array<struct<keyword:string,name:string,rules:array<struct<label:string,pattern:string,priority:int,confidence:double>>>>")
    present = F.filter(F.filter(groups, lambda group: F.contains(text, group["keyword"])), lambda group: F.rlike(text, group["name"]))
    return F.flatten(F.transform(present, lambda group: group["rules"]))


def _detections(text: Column, rules: Column) -> Column:
    """start, end, rank, label and confidence of every match of every rule, sorted by place.

    Of detections that start together, the longest comes first, and of equal ones that
    of the highest priority.
    """

    def spans(rule: Column) -> Column:
        found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        gaps = F.when(F.size(found) > 0, F.split(text, rule["pattern"], F.lit(-1)))
        # Each match starts where the gap before it ends.
        lengths = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,tail:int,rank:int,label:string,confidence:double>>").alias("out"))
        walked = F.aggregate(
            F.filter(lengths, lambda x: x["match"].isNotNull()),
            start,
            lambda state, x: F.struct(
                (state["at"] + x["gap"] + x["match"]).alias("at"),
                F.array_append(
                    state["out"],
                    F.struct(
                        (state["at"] + x["gap"]).alias("start"),
                        (-(state["at"] + x["gap"] + x["match"])).alias("tail"),
                        (-rule["priority"]).alias("rank"),
                        rule["label"].alias("label"),
                        rule["confidence"].alias("confidence"),
                    ),
                ).alias("out"),
            ),
        )
        return F.coalesce(walked["out"], start["out"])

    return F.array_sort(F.flatten(F.transform(rules, spans)))


def _unsuppressed(detections: Column) -> Column:
    """Labels and best confidence of the detections left once overlaps are resolved.

    A detection inside an earlier one is dropped. Of two that overlap in part, the one
    of higher priority stays, and the earlier one where priorities are equal.
    """
    none = F.lit(None).cast("struct<start:int,tail:int,rank:int,label:string,confidence:double>")
    state = F.struct(none.alias("last"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def settle(state: Column, following: Column) -> Column:
        last = state["last"]
        return F.struct(
            following.alias("last"),
            F.when(last.isNull(), state["labels"]).otherwise(F.array_union(state["labels"], F.array(last["label"]))).alias("labels"),
            F.greatest(state["score"], last["confidence"]).alias("score"),
        )

    def step(state: Column, found: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (found["start"] >= -last["tail"])
        stronger = (found["tail"] < last["tail"]) & (found["rank"] < last["rank"])
        replaced = F.struct(found.alias("last"), state["labels"].alias("labels"), state["score"].alias("score"))
        return F.when(apart, settle(state, found)).when(stronger, replaced).otherwise(state)

    return F.aggregate(detections, state, step, lambda state: settle(state, none))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Word positions at which the phrase's words stand side by side."""
    first, *rest = phrase.split()
    at = F.filter(
        F.transform(words, lambda w, i: F.when(w == first, i)),
        lambda i: i.isNotNull(),
    )
    for k, word in enumerate(rest, 1):
        at = F.filter(at, _followed(words, k, word))
    return at


def _followed(words: Column, offset: int, word: str):
    return lambda i: F.coalesce(F.get(words, i + offset) == word, F.lit(False))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with the license phrases and license references of its text.

    n_words counts the words of the whole text (runs of ASCII letters, digits and any
    non-ASCII characters); n_base, first_word and last_word tell how often the base
    phrases occur and where the first and last of them start; base_labels and labels are
    sorted, comma-joined names; score is the confidence of the clearest detection, 0
    without any. Null and empty texts have no words and no labels. Repeated rows are
    scanned one by one, and other columns are ignored.
    """
    text, words, spaced = F.col("_text"), F.col("_words"), F.col("_spaced")
    gated = text.rlike(VOCABULARY)
    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id",
        F.size(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0))).cast("bigint").alias("n_words"),
        F.when(gated, F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{WORD}+"), F.lit(0))).alias("_words"),
    )
    starts = {phrase: _phrase_starts(words, phrase) for phrase in BASE_PHRASES}
    placed = (
        counted.withColumn("_spaced", F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")))
        .withColumn("_rules", F.when(spaced.isNotNull(), _rules_for(spaced)))
        .withColumn("_starts", F.struct(*(at.alias(BASE_PHRASES[phrase]) for phrase, at in starts.items())))
        .withColumn("_found", F.when(F.size("_rules") > 0, _unsuppressed(_detections(spaced, F.col("_rules")))))
    )
    labels = BASE_PHRASES.values()
    all_starts = F.flatten(F.array(*(F.col(f"_starts.{label}") for label in labels)))
    present = F.array_compact(F.array(*(F.when(F.size(f"_starts.{label}") > 0, F.lit(label)) for label in sorted(labels))))
    return (
        placed.withColumns({"_at": all_starts, "_base": present})
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("_at").isNull(), 0).otherwise(F.size("_at")).cast("bigint").alias("n_base"),
            F.array_min("_at").cast("bigint").alias("first_word"),
            F.array_max("_at").cast("bigint").alias("last_word"),
            F.array_join("_base", ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("_base", F.coalesce("_found.labels", F.array().cast("array<string>")))), ",").alias("labels"),
            F.greatest(F.coalesce("_found.score", F.lit(0.0)), F.when(F.size("_base") > 0, 0.6).otherwise(0.0)).alias("score"),
        )
    )
